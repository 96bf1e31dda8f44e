"""Pseudonyms keep their format, stay linked and lead back with the key.

All personal data here is made up.
"""

from __future__ import annotations

import random
import re

from qualigate.llm.pseudonyms import Permutation, Pseudonymiser, luhn_digit, pseudonymise

VALUES = {
    "card": "4539 1488 0343 6467",
    "date": "2021-02-28",
    "email": "Jane.Doe7@mail.example.com",
    "ip": "192.0.2.17",
    "key": "0123456789abcdef0123456789abcdef",
    "phone": "+1 (555) 555-0142",
    "ssn": "219-09-9999",
}


def test_permutation_is_one_to_one():
    for n in (1, 2, 10, 97, 1000):
        there, back = Permutation(b"k", n, "x"), Permutation(b"k", n, "x", True)
        assert sorted(map(there, range(n))) == list(range(n))
        assert all(back(there(i)) == i for i in range(n))


def test_values_change_within_their_format(documents):
    rows = [(i, f"{i}: {v}, then {v}.") for i, v in enumerate(VALUES.values())] + [(50, "mail " + VALUES["email"])]
    done = pseudonymise(documents(rows), "secret")
    got = {r.doc_id: r for r in done.collect()}
    for i, (kind, value) in enumerate(VALUES.items()):
        first, second = re.fullmatch(rf"{i}: (.+), then (.+)\.", got[i].text).groups()
        assert first == second != value and got[i].kinds == [kind] and got[i].n_replaced == 2
        if kind != "ip":
            shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", s)))
            assert len(first) == len(value) and (kind == "key" or shape(first) == shape(value))
    digits = re.sub(r"\D", "", got[0].text[3:22])
    assert luhn_digit(digits[:-1]) == digits[-1]
    assert got[50].text.split()[1] in got[2].text
    back = {r.doc_id: r.text for r in pseudonymise(done, "secret", backwards=True).collect()}
    assert back == dict(rows)


def test_phone_numbers_with_any_area_code():
    there, back = Pseudonymiser(b"k"), Pseudonymiser(b"k", backwards=True)
    for value in ("+1 (017) 555-7713", "(132) 555-1352", "+1 171 555 2028", "+10175557713", "(555) 123-4567", "+1 (000) 000-0000"):
        new, found = there(f"call {value}.")
        assert found == {"phone": 1} and value not in new
        assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"call {value}.")
        assert back(new)[0] == f"call {value}."
    assert there("rows 017 555 7713")[0] == "rows 017 555 7713"


def test_cards_beside_other_numbers():
    there, back = Pseudonymiser(b"k"), Pseudonymiser(b"k", backwards=True)
    rng = random.Random(5)
    behind = {"": 0, " 12/27": 0, " 123": 0, " 12-27": 0, " 192.0.2.17": 1, " 26.02.2021": 1, " 555 555 0142": 1, " 18@example.com": 1, " 4111 1111 1111 1111": 1}
    for i in range(900):
        payload = f"{rng.randrange(10**15):015}"
        number = payload + luhn_digit(payload)
        card = rng.choice([number, " ".join(re.findall("....", number)), "3782 822463 10005"])
        tail, more = list(behind.items())[i % len(behind)]
        text = f"{rng.choice(['', 'card ', '12:30:05 '])}{card}{tail}"
        new, found = there(text)
        assert card not in new and sum(found.values()) == 1 + more, text
        assert not more or tail not in new, text
        assert back(new)[0] == text
    assert there("4539 1488 0343 6468 192.0.2.17")[1] == {"ip": 1}
    assert there("555 555 0142 555 555 0143")[1] == {"phone": 2}


def test_keys_in_capitals():
    there, back = Pseudonymiser(b"k"), Pseudonymiser(b"k", backwards=True)
    small, capital = (there(f'TOKEN = "{v}"')[0] for v in (VALUES["key"], VALUES["key"].upper()))
    assert VALUES["key"].upper() not in capital and capital == f'TOKEN = "{small[9:-1].upper()}"'
    assert back(capital)[0] == f'TOKEN = "{VALUES["key"].upper()}"'


def test_invalid_values_and_odd_rows_stay(documents):
    rows = [(1, "4539 1488 0343 6468 2021-02-30 999.1.1.1 000-12-3456 version 2.0.1 a@b"), (2, None), (3, ""), (4, "x" * 300_000), (4, "x" * 300_000), (None, "n")]
    got = [(r.doc_id, r.text) for r in pseudonymise(documents(rows), "k").collect()]
    assert got == rows
    assert pseudonymise(documents([]), "k").collect() == []
