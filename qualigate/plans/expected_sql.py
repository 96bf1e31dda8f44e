"""Expected results of the standard jobs, stated as DuckDB SQL.

Each constant is an independent, set-based statement of one job's result over
the inventory tables registered as views under their own names. The tests run
both and compare the rows; the jobs never use this SQL.
"""

from __future__ import annotations

# Attribute columns of the two inventory extracts, in table order.
APP_ATTRIBUTES = (
    "AppID", "AppStatus", "ApplicationType", "AppFullName", "AppShortName", "AppDescription",
    "AppOwner", "BusinessUnit", "Criticality", "GoLiveDate", "Action",
)
INFRA_ATTRIBUTES = (
    "HostName", "AppID", "Environment", "OSName", "CPUCount", "MemoryGB", "DataCenter",
    "SupportGroup", "PatchLevel", "DecomDate", "Notes",
)
META = ("rec_id", "src_file", "src_line", "extract_ts", "loaded_at")


def _in_list(names) -> str:
    return "(" + ", ".join("'" + n + "'" for n in names) + ")"


def _cells(table: str, attrs) -> str:
    return " UNION ALL ".join(
        f"SELECT rec_id, '{a}' AS attr, \"{a}\" AS val FROM {table}" for a in attrs
    )


_BINDINGS_CTE = """
bind AS (SELECT DISTINCT Data_Source_Name, Application_Name, Table_Name, Attribute_Name,
                Rules_Applicable, Action, Priority FROM dq_bindings),
bind_codes AS (SELECT DISTINCT b.*, trim(s.piece, ' ') AS rule_code
               FROM bind b, unnest(string_split(b.Rules_Applicable, '|')) AS s(piece)
               WHERE trim(s.piece, ' ') <> ''),
usable AS (SELECT * FROM bind_codes
           WHERE rule_code = 'DQ6' AND trim(Action, ' ') IN ('Reject', 'Warning'))
"""


def _violations(table: str, attrs, label: str | None, run_id: str = "run-0001") -> str:
    label_filter = f"AND u.Table_Name = '{label}'" if label else ""
    return f"""
SELECT '{run_id}' AS RunID, u.Data_Source_Name, u.Application_Name, u.Table_Name, u.Attribute_Name,
       'DQ6' AS inComingRule, c.rec_id AS Primary_key_val, 'null' AS ErrVal, 'ER6' AS ErrCd,
       u.Action, u.Attribute_Name || ' column has null value' AS ErrMsg,
       '2025-07-01 00:00:00' AS Run_Timestamp, u.Priority
FROM ({_cells(table, attrs)}) c JOIN usable u ON u.Attribute_Name = c.attr {label_filter}
WHERE c.val IS NULL"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes if c.strip()) + "\n"


APP_VIOLATIONS_CTE = _BINDINGS_CTE + ",\nv AS (" + _violations("app_records", APP_ATTRIBUTES, None) + ")"

APP_GOVERNED_CTE = f"""
governed AS (SELECT DISTINCT Attribute_Name AS attr FROM bind
             WHERE Attribute_Name IN {_in_list(META + APP_ATTRIBUTES)}),
passed AS (SELECT c.rec_id, list_sort(list(c.attr || ':' || c.val)) AS toks
           FROM ({_cells('app_records', APP_ATTRIBUTES)}) c JOIN governed g ON g.attr = c.attr
           WHERE c.val IS NOT NULL GROUP BY c.rec_id)
"""

# Violations of the application records: every usable binding, any label.
APP_VIOLATIONS_SQL = _with(APP_VIOLATIONS_CTE) + "SELECT * FROM v"

APP_VIOLATIONS_OWN_LABEL_SQL = (
    _with(_BINDINGS_CTE) + _violations("app_records", APP_ATTRIBUTES, "APP_INV_T1")
)

INFRA_VIOLATIONS_SQL = _with(_BINDINGS_CTE) + _violations("infra_records", INFRA_ATTRIBUTES, None)

BOTH_INVENTORIES_OWN_LABEL_VIOLATIONS_SQL = (
    _with(_BINDINGS_CTE)
    + _violations("app_records", APP_ATTRIBUTES, "APP_INV_T1")
    + " UNION ALL "
    + _violations("infra_records", INFRA_ATTRIBUTES, "INFRA_INV_T2")
)

VIOLATION_REPORT_SQL = _with(APP_VIOLATIONS_CTE) + (
    "SELECT RunID, Data_Source_Name, Application_Name, Table_Name, Attribute_Name, inComingRule, "
    "Primary_key_val, ErrVal, ErrCd, Action, ErrMsg, Run_Timestamp FROM v"
)

VIOLATION_REPORT_LEGACY_TEXTS_SQL = _with(APP_VIOLATIONS_CTE) + (
    "SELECT RunID, Data_Source_Name, Application_Name, Table_Name, Attribute_Name, inComingRule, "
    "Primary_key_val, ErrVal, ErrCd, Action, "
    "CASE WHEN trim(Action, ' ') = 'Reject' THEN Attribute_Name ELSE left(Attribute_Name, 1) END "
    "|| ' cloumn has null Value' AS ErrMsg, Run_Timestamp FROM v"
)

VIOLATION_COUNTS_SQL = _with(APP_VIOLATIONS_CTE) + """
SELECT Attribute_Name, trim(Action, ' ') AS severity, count(*)::BIGINT AS violations,
       count(DISTINCT Primary_key_val)::BIGINT AS records
FROM v GROUP BY 1, 2"""

VIOLATION_JSON_SQL = _with(APP_VIOLATIONS_CTE) + """
SELECT Primary_key_val, Attribute_Name, Action,
       '{"Attribute_Name":' || to_json(Attribute_Name)::VARCHAR || ',"ErrVal":' || to_json(ErrVal)::VARCHAR || '}' AS json
FROM v"""

PASSED_ATTRIBUTES_SQL = _with(APP_VIOLATIONS_CTE, APP_GOVERNED_CTE) + """
SELECT o.Primary_key_val AS ID, p.toks AS pass_attribute, o.Primary_key_val
FROM (SELECT DISTINCT Primary_key_val FROM v) o LEFT JOIN passed p ON p.rec_id = o.Primary_key_val"""

_RENDER = "CASE WHEN len({x}) > 0 THEN '[' || array_to_string({x}, ', ') || ']' END"

_AUDIT_CTE = f"""
grp AS (
  SELECT Primary_key_val, Table_Name,
    list_sort(list(DISTINCT Attribute_Name || ':' || ErrVal) FILTER (WHERE trim(Action, ' ') = 'Reject')) AS rej,
    list_sort(list(DISTINCT Attribute_Name || ':' || ErrVal) FILTER (WHERE trim(Action, ' ') = 'Warning')) AS warn,
    list_sort(list(DISTINCT inComingRule) FILTER (WHERE trim(Action, ' ') = 'Warning')) AS rules
  FROM v GROUP BY Primary_key_val, Table_Name),
audit AS (
  SELECT 'run-0001' AS RunId, g.Table_Name AS table_name, g.Primary_key_val AS primary_key_val,
    {_RENDER.format(x='g.rej')} AS Rejected_attributes,
    {_RENDER.format(x='p.toks')} AS Pass_attribute,
    {_RENDER.format(x='g.warn')} AS Warning_attributes,
    CASE WHEN len(g.rules) > 0 THEN array_to_string(g.rules, '|') END AS inComingRule
  FROM grp g LEFT JOIN passed p ON p.rec_id = g.Primary_key_val)
"""

AUDIT_REPORT_SQL = _with(APP_VIOLATIONS_CTE, APP_GOVERNED_CTE, _AUDIT_CTE) + "SELECT * FROM audit"

AUDIT_REPORT_WITH_VALUES_ONLY_SQL = (
    _with(APP_VIOLATIONS_CTE, APP_GOVERNED_CTE, _AUDIT_CTE)
    + "SELECT * FROM audit WHERE Pass_attribute IS NOT NULL"
)

_REJECTS = "(SELECT Primary_key_val, list_sort(list(DISTINCT Attribute_Name)) AS reject_attributes FROM v WHERE trim(Action, ' ') = 'Reject' GROUP BY 1)"

RECORDS_WITHOUT_REJECT_SQL = _with(APP_VIOLATIONS_CTE) + f"""
SELECT r.* FROM app_records r WHERE r.rec_id NOT IN (SELECT Primary_key_val FROM {_REJECTS})"""

RECORDS_WITH_REJECT_SQL = _with(APP_VIOLATIONS_CTE) + f"""
SELECT r.*, x.reject_attributes FROM app_records r JOIN {_REJECTS} x ON x.Primary_key_val = r.rec_id"""

WARNING_ONLY_RECORDS_WITH_VALUES_SQL = _with(APP_VIOLATIONS_CTE, APP_GOVERNED_CTE) + f"""
SELECT r.* FROM app_records r
WHERE r.rec_id IN (SELECT Primary_key_val FROM v WHERE trim(Action, ' ') = 'Warning')
  AND r.rec_id NOT IN (SELECT Primary_key_val FROM {_REJECTS})
  AND r.rec_id IN (SELECT rec_id FROM passed)"""

_PER_RECORD = """
per_rec AS (
  SELECT r.rec_id,
    count(v.Primary_key_val) FILTER (WHERE trim(v.Action, ' ') = 'Reject') AS rej,
    count(v.Primary_key_val) FILTER (WHERE trim(v.Action, ' ') = 'Warning') AS warn,
    count(v.Primary_key_val) AS n
  FROM app_records r LEFT JOIN v ON v.Primary_key_val = r.rec_id GROUP BY r.rec_id)
"""

RUN_SUMMARY_SQL = _with(APP_VIOLATIONS_CTE, APP_GOVERNED_CTE, _AUDIT_CTE, _PER_RECORD) + """
SELECT 'run-0001' AS RunID, count(*)::BIGINT AS records, sum(n)::BIGINT AS violations,
  sum(rej)::BIGINT AS reject_violations, sum(warn)::BIGINT AS warning_violations,
  count(*) FILTER (WHERE rej > 0 AND warn = 0)::BIGINT AS reject_only,
  count(*) FILTER (WHERE rej > 0 AND warn > 0)::BIGINT AS both,
  count(*) FILTER (WHERE rej = 0 AND warn > 0)::BIGINT AS warning_only,
  count(*) FILTER (WHERE rej = 0 AND warn = 0)::BIGINT AS clean,
  (SELECT count(*) FROM audit)::BIGINT AS audit_rows,
  count(*) FILTER (WHERE rej = 0)::BIGINT AS accepted
FROM per_rec"""

RECORD_QUALITY_SCORE_SQL = _with(APP_VIOLATIONS_CTE, APP_GOVERNED_CTE, _PER_RECORD) + f"""
, filled AS (SELECT c.rec_id, count(c.val) AS filled
             FROM ({_cells('app_records', APP_ATTRIBUTES)}) c JOIN governed g ON g.attr = c.attr GROUP BY 1)
SELECT p.rec_id, (SELECT count(*) FROM governed)::BIGINT AS governed, coalesce(f.filled, 0)::BIGINT AS filled,
  CASE WHEN (SELECT count(*) FROM governed) > 0
       THEN coalesce(f.filled, 0)::DOUBLE / (SELECT count(*) FROM governed) END AS score,
  p.rej::BIGINT AS rejects, p.warn::BIGINT AS warnings
FROM per_rec p LEFT JOIN filled f ON f.rec_id = p.rec_id"""

VIOLATIONS_PER_RECORD_HISTOGRAM_SQL = _with(APP_VIOLATIONS_CTE, _PER_RECORD) + """
SELECT n::BIGINT AS violations, count(*)::BIGINT AS records FROM per_rec GROUP BY n"""

# ------------------------------------------------------------------ bindings
NORMALIZED_BINDINGS_SQL = _with(_BINDINGS_CTE) + """
SELECT *, trim(Action, ' ') AS action_trimmed,
  CASE WHEN regexp_full_match(trim(Priority, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(Priority, ' ') AS BIGINT) END AS priority_num
FROM bind"""

EXPANDED_RULE_LIST_SQL = _with(_BINDINGS_CTE) + "SELECT * FROM bind_codes"

APPLICABLE_BINDINGS_SQL = _with(_BINDINGS_CTE) + f"""
SELECT b.*, (trim(b.Action, ' ') IN ('Reject', 'Warning')
             AND EXISTS (SELECT 1 FROM bind_codes c WHERE c.rule_code = 'DQ6'
               AND c.Data_Source_Name IS NOT DISTINCT FROM b.Data_Source_Name
               AND c.Application_Name IS NOT DISTINCT FROM b.Application_Name
               AND c.Table_Name IS NOT DISTINCT FROM b.Table_Name
               AND c.Attribute_Name IS NOT DISTINCT FROM b.Attribute_Name
               AND c.Rules_Applicable IS NOT DISTINCT FROM b.Rules_Applicable
               AND c.Action IS NOT DISTINCT FROM b.Action
               AND c.Priority IS NOT DISTINCT FROM b.Priority)) IS TRUE AS usable
FROM bind b WHERE b.Attribute_Name IN {_in_list(META + APP_ATTRIBUTES)}"""

_KEYS7 = "Data_Source_Name, Application_Name, Table_Name, Attribute_Name, Rules_Applicable, Action, Priority"
_SAME7 = " AND ".join(
    f"c.{k} IS NOT DISTINCT FROM b.{k}" for k in _KEYS7.split(", ")
)

BINDING_ISSUES_SQL = _with(_BINDINGS_CTE) + f"""
, counted AS (SELECT {_KEYS7}, count(*) AS copies FROM dq_bindings GROUP BY ALL),
issues AS (
  SELECT {_KEYS7}, 'unknown_column' AS issue FROM counted
   WHERE Attribute_Name IS NULL OR Attribute_Name NOT IN {_in_list(META + tuple(sorted(set(APP_ATTRIBUTES) | set(INFRA_ATTRIBUTES))))}
  UNION ALL SELECT {_KEYS7}, 'unknown_action' FROM counted
   WHERE (trim(Action, ' ') IN ('Reject', 'Warning')) IS NOT TRUE
  UNION ALL SELECT {_KEYS7}, 'no_rules' FROM counted b
   WHERE NOT EXISTS (SELECT 1 FROM bind_codes c WHERE {_SAME7})
  UNION ALL SELECT {_KEYS7}, 'unknown_code' FROM counted b
   WHERE EXISTS (SELECT 1 FROM bind_codes c WHERE {_SAME7} AND c.rule_code NOT IN ('DQ6', 'DQ1'))
  UNION ALL SELECT {_KEYS7}, 'repeated' FROM counted WHERE copies > 1)
SELECT * FROM issues"""

_USABLE_BINDINGS = "(SELECT DISTINCT " + _KEYS7 + " FROM usable)"

GOVERNED_ATTRIBUTE_MATRIX_SQL = _with(_BINDINGS_CTE) + f"""
SELECT Table_Name, Attribute_Name,
  count(*) FILTER (WHERE trim(Action, ' ') = 'Reject')::BIGINT AS reject_bindings,
  count(*) FILTER (WHERE trim(Action, ' ') = 'Warning')::BIGINT AS warning_bindings,
  min(CASE WHEN regexp_full_match(trim(Priority, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(Priority, ' ') AS BIGINT) END) AS min_priority
FROM {_USABLE_BINDINGS} GROUP BY Table_Name, Attribute_Name"""

_TABLE_COLUMNS = " UNION ALL ".join(
    [f"SELECT 'app_records' AS table_name, '{a}' AS column_name" for a in APP_ATTRIBUTES]
    + [f"SELECT 'infra_records', '{a}'" for a in INFRA_ATTRIBUTES]
)

UNCHECKED_COLUMNS_SQL = _with(_BINDINGS_CTE) + f"""
SELECT t.table_name, t.column_name,
  (SELECT count(*) FROM bind b WHERE b.Attribute_Name = t.column_name)::BIGINT AS bindings
FROM ({_TABLE_COLUMNS}) t
WHERE t.column_name NOT IN (SELECT Attribute_Name FROM usable)"""

RULE_CATALOG_COVERAGE_SQL = _with(_BINDINGS_CTE) + """
, codes AS (SELECT Rule_Code AS code FROM dq_rule_catalog UNION SELECT rule_code FROM bind_codes)
SELECT c.code, c.code IN (SELECT Rule_Code FROM dq_rule_catalog) AS in_catalog,
  (SELECT Is_Active FROM dq_rule_catalog k WHERE k.Rule_Code = c.code) AS is_active,
  (SELECT count(*) FROM bind_codes b WHERE b.rule_code = c.code)::BIGINT AS bindings,
  c.code = 'DQ6' AS enforced
FROM codes c"""

# ------------------------------------------------------------------ profiles
_APP_CELLS = "(" + _cells("app_records", APP_ATTRIBUTES) + ")"

NULL_CELLS_SQL = f"SELECT rec_id, attr AS Attribute_Name FROM {_APP_CELLS} c WHERE val IS NULL"

GOVERNED_CELLS_SQL = _with(_BINDINGS_CTE, APP_GOVERNED_CTE) + f"""
SELECT c.rec_id, c.attr AS Attribute_Name, c.val AS value, c.attr || ':' || c.val AS token
FROM {_APP_CELLS} c JOIN governed g ON g.attr = c.attr WHERE c.val IS NOT NULL"""

FULLY_EMPTY_RECORDS_SQL = _with(_BINDINGS_CTE, APP_GOVERNED_CTE) + """
SELECT r.rec_id, r.src_file, r.src_line, (SELECT count(*) FROM governed)::BIGINT AS governed
FROM app_records r WHERE r.rec_id NOT IN (SELECT rec_id FROM passed)"""

ATTRIBUTE_COMPLETENESS_SQL = f"""
SELECT attr AS attribute, count(*)::BIGINT AS rows, count(*) FILTER (WHERE val IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE trim(val, ' ') = '')::BIGINT AS blanks,
  count(*) FILTER (WHERE lower(trim(val, ' ')) IN ('null', 'n/a'))::BIGINT AS placeholders,
  (count(*) - count(*) FILTER (WHERE val IS NULL))::DOUBLE / count(*) AS completeness
FROM {_APP_CELLS} c GROUP BY attr"""

_ATTR_LIST = ", ".join(f'"{a}"' for a in APP_ATTRIBUTES)

DUPLICATE_LINES_SQL = f"""
SELECT min(rec_id) AS first_rec_id, src_file, src_line, count(*)::BIGINT AS copies, list_sort(list(rec_id)) AS rec_ids
FROM app_records GROUP BY src_file, src_line, extract_ts, {_ATTR_LIST} HAVING count(*) > 1"""

APP_ID_VARIANTS_SQL = """
SELECT upper(trim(AppID, ' ')) AS norm_id, list_sort(list(DISTINCT AppID)) AS variants, count(*)::BIGINT AS lines
FROM app_records WHERE AppID IS NOT NULL GROUP BY 1 HAVING count(DISTINCT AppID) > 1"""

TOP_OFFENDING_RECORDS_SQL = _with(APP_VIOLATIONS_CTE, _PER_RECORD) + """
SELECT row_number() OVER (ORDER BY p.n DESC, p.rec_id)::BIGINT AS rank, p.rec_id, p.n::BIGINT AS violations,
  p.rej::BIGINT AS rejects, r.src_file, r.src_line
FROM per_rec p JOIN app_records r ON r.rec_id = p.rec_id WHERE p.n > 0
ORDER BY p.n DESC, p.rec_id LIMIT 100"""

_MISSING = " + ".join(f'("{a}" IS NULL)::INT' for a in APP_ATTRIBUTES)

_REC_FLAGS = f"""
flags AS (SELECT r.*, coalesce(p.rej, 0) > 0 AS is_rej, coalesce(p.warn, 0) > 0 AS is_warn, ({_MISSING}) AS missing
          FROM app_records r LEFT JOIN per_rec p ON p.rec_id = r.rec_id)
"""

TOP_OFFENDING_SOURCE_FILES_SQL = _with(APP_VIOLATIONS_CTE, _PER_RECORD, _REC_FLAGS) + """
, per_file AS (SELECT src_file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE is_rej)::BIGINT AS rejected,
                 (count(*) FILTER (WHERE is_rej))::DOUBLE / count(*) AS reject_share FROM flags GROUP BY src_file)
SELECT row_number() OVER (ORDER BY reject_share DESC, lines DESC, src_file)::BIGINT AS rank, src_file, lines, rejected, reject_share
FROM per_file ORDER BY reject_share DESC, lines DESC, src_file LIMIT 20"""

QUALITY_BY_APP_ID_SQL = _with(APP_VIOLATIONS_CTE, _PER_RECORD, _REC_FLAGS) + """
SELECT trim(AppID, ' ') AS app_key, count(*)::BIGINT AS lines, count(*) FILTER (WHERE is_rej)::BIGINT AS rejected,
  count(*) FILTER (WHERE is_warn AND NOT is_rej)::BIGINT AS warned_only, sum(missing)::BIGINT AS missing_cells
FROM flags GROUP BY 1"""

COMPLETENESS_BY_OWNER_SQL = _with(APP_VIOLATIONS_CTE, _PER_RECORD, _REC_FLAGS) + """
SELECT AppOwner, count(*)::BIGINT AS lines, sum(missing)::BIGINT AS missing_cells,
  count(*) FILTER (WHERE is_rej)::BIGINT AS rejected, (count(*) FILTER (WHERE is_rej))::DOUBLE / count(*) AS reject_share
FROM flags GROUP BY AppOwner"""

LATE_LOADED_LINES_SQL = _with(APP_VIOLATIONS_CTE, _PER_RECORD, _REC_FLAGS) + """
SELECT rec_id, src_file, floor((epoch_us(loaded_at) - epoch_us(extract_ts)) / 1000000)::BIGINT AS delay_seconds, is_rej AS rejected
FROM flags WHERE epoch_us(loaded_at) - epoch_us(extract_ts) > 86400000000"""

_LAST_APP_START = "(SELECT max(started_at) FROM dq_runs WHERE status = 'SUCCEEDED' AND Table_Name = 'APP_INV_T1')"

LATE_LINES_MISSED_BY_LAST_RUN_SQL = f"""
SELECT rec_id, src_file, extract_ts, loaded_at FROM app_records
WHERE extract_ts < {_LAST_APP_START} AND loaded_at >= {_LAST_APP_START}"""

# ------------------------------------------------------------- stored runs
_COUNTED_CTE = """
hi AS (SELECT RunID, arg_max(started_at, attempt) AS since FROM dq_runs GROUP BY RunID),
counted AS (SELECT DISTINCT l.* FROM violation_log l LEFT JOIN hi ON hi.RunID = l.RunID
            WHERE hi.since IS NULL OR (l.Run_Timestamp || '+00')::TIMESTAMPTZ >= hi.since)
"""

_SUCCEEDED_APP = """
app_runs AS (SELECT RunID, max(started_at) AS s FROM dq_runs WHERE status = 'SUCCEEDED' AND Table_Name = 'APP_INV_T1' GROUP BY RunID),
r_run AS (SELECT RunID FROM app_runs ORDER BY s DESC, RunID DESC LIMIT 1),
p_run AS (SELECT RunID FROM app_runs ORDER BY s DESC, RunID DESC LIMIT 1 OFFSET 1)
"""

COMPACTED_VIOLATION_LOG_SQL = _with(_COUNTED_CTE) + "SELECT * FROM counted"

VIOLATION_SUMMARY_BY_RUN_SQL = _with(_COUNTED_CTE) + """
SELECT RunID, Table_Name, Attribute_Name, trim(Action, ' ') AS severity, count(*)::BIGINT AS violations,
  count(DISTINCT Primary_key_val)::BIGINT AS records FROM counted GROUP BY 1, 2, 3, 4"""

VIOLATION_TREND_DAILY_SQL = _with(_COUNTED_CTE) + """
SELECT left(Run_Timestamp, 10)::DATE AS day, Table_Name, trim(Action, ' ') AS severity, count(*)::BIGINT AS violations,
  count(DISTINCT Primary_key_val)::BIGINT AS records, count(DISTINCT RunID)::BIGINT AS runs FROM counted GROUP BY 1, 2, 3"""

NEW_AND_RESOLVED_VIOLATIONS_SQL = _with(_COUNTED_CTE, _SUCCEEDED_APP) + """
, ids AS (SELECT DISTINCT Primary_key_val, Attribute_Name, trim(Action, ' ') AS severity, RunID FROM counted)
SELECT Primary_key_val, Attribute_Name, severity, 'new' AS change FROM ids WHERE RunID = (SELECT RunID FROM r_run)
EXCEPT SELECT Primary_key_val, Attribute_Name, severity, 'new' FROM ids WHERE RunID = (SELECT RunID FROM p_run)
UNION ALL
(SELECT Primary_key_val, Attribute_Name, severity, 'resolved' FROM ids WHERE RunID = (SELECT RunID FROM p_run)
 EXCEPT SELECT Primary_key_val, Attribute_Name, severity, 'resolved' FROM ids WHERE RunID = (SELECT RunID FROM r_run))"""

LATEST_RUN_VIOLATIONS_SQL = _with(_COUNTED_CTE) + """
, latest AS (SELECT Table_Name, arg_max(RunID, started_at) AS RunID FROM dq_runs WHERE status = 'SUCCEEDED' GROUP BY Table_Name)
SELECT c.* FROM counted c JOIN latest l ON l.Table_Name = c.Table_Name AND l.RunID = c.RunID"""

RESTART_FAILED_RUNS_SQL = """
WITH hi AS (SELECT RunID, arg_max(Table_Name, attempt) AS Table_Name, count(*)::BIGINT AS attempts,
                   arg_max(status, attempt) AS last_status FROM dq_runs GROUP BY RunID)
SELECT h.RunID, h.Table_Name, h.attempts, h.last_status,
  (SELECT count(*) FROM violation_log l WHERE l.RunID = h.RunID)::BIGINT AS stored_rows
FROM hi h WHERE h.last_status <> 'SUCCEEDED'"""

STORED_VIOLATION_REPORT_SQL = _with(_COUNTED_CTE, _SUCCEEDED_APP) + """
SELECT RunID, Data_Source_Name, Application_Name, Table_Name, Attribute_Name, inComingRule, Primary_key_val,
  ErrVal, ErrCd, Action, ErrMsg, Run_Timestamp FROM counted WHERE RunID = (SELECT RunID FROM r_run)"""

STORED_AUDIT_REPORT_SQL = _with(_BINDINGS_CTE, APP_GOVERNED_CTE, _COUNTED_CTE, _SUCCEEDED_APP) + """
, v AS (SELECT * FROM counted WHERE RunID = (SELECT RunID FROM r_run))
, """ + _AUDIT_CTE.strip().replace("'run-0001'", "(SELECT RunID FROM r_run)") + "\nSELECT * FROM audit"

STORED_ACCEPTED_RECORDS_SQL = _with(_COUNTED_CTE, _SUCCEEDED_APP) + """
SELECT r.* FROM app_records r WHERE r.rec_id NOT IN (
  SELECT Primary_key_val FROM counted WHERE RunID = (SELECT RunID FROM r_run) AND trim(Action, ' ') = 'Reject')"""

# ------------------------------------------------------------ keys and CSV
RECORD_KEYS_IN_FILE_ORDER_SQL = """
SELECT rec_id, row_number() OVER (ORDER BY src_file, src_line, rec_id)::BIGINT AS row_key FROM app_records"""

_PRIORITY_NUM = "CASE WHEN regexp_full_match(trim(Priority, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(Priority, ' ') AS BIGINT) END"

EXPORTED_VIOLATION_REPORT_SQL = _with(APP_VIOLATIONS_CTE) + f"""
SELECT RunID, Data_Source_Name, Application_Name, Table_Name, Attribute_Name, inComingRule, Primary_key_val,
  ErrVal, ErrCd, Action, ErrMsg, Run_Timestamp,
  row_number() OVER (ORDER BY {_PRIORITY_NUM} NULLS LAST, Priority NULLS LAST, Primary_key_val,
    Attribute_Name NULLS FIRST, inComingRule NULLS FIRST, Data_Source_Name NULLS FIRST,
    Application_Name NULLS FIRST, Table_Name NULLS FIRST, Action NULLS FIRST)::BIGINT AS line_no
FROM v"""

EXPORTED_AUDIT_REPORT_SQL = _with(APP_VIOLATIONS_CTE, APP_GOVERNED_CTE, _AUDIT_CTE) + """
SELECT *, row_number() OVER (ORDER BY primary_key_val, table_name NULLS FIRST)::BIGINT AS line_no FROM audit"""

EXPORTED_ACCEPTED_RECORDS_SQL = _with(APP_VIOLATIONS_CTE) + f"""
SELECT r.rec_id, r.src_file, r.src_line, r.extract_ts, r.loaded_at, {", ".join(f'NULLIF(r."{a}", {chr(39)}{chr(39)}) AS "{a}"' for a in APP_ATTRIBUTES)}
FROM app_records r WHERE r.rec_id NOT IN (SELECT Primary_key_val FROM {_REJECTS})"""

# ------------------------------------------------------------ runs
NEW_LINES_VIOLATIONS_SQL = _with(_BINDINGS_CTE) + f"""
SELECT * REPLACE ('run-0002' AS RunID) FROM ({_violations('app_records', APP_ATTRIBUTES, None)})
WHERE Primary_key_val IN (SELECT rec_id FROM app_records WHERE loaded_at >= {_LAST_APP_START})"""

_ACCEPTED_KEYED = _with(APP_VIOLATIONS_CTE) + f"""
, acc AS (SELECT r.*, trim(r.AppID, ' ') AS app_key FROM app_records r
          WHERE r.rec_id NOT IN (SELECT Primary_key_val FROM {_REJECTS}) AND trim(r.AppID, ' ') <> '')
"""

APP_MASTER_SQL = _ACCEPTED_KEYED + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY app_key ORDER BY extract_ts DESC, loaded_at DESC, rec_id DESC) AS rn,
                    count(*) OVER (PARTITION BY app_key) AS versions FROM acc)
SELECT app_key, rec_id, extract_ts, """ + ", ".join(f'"{a}"' for a in APP_ATTRIBUTES) + """, versions::BIGINT AS versions
FROM ranked WHERE rn = 1"""

_TRACKED = ("AppStatus", "ApplicationType", "AppFullName", "AppShortName", "AppOwner", "BusinessUnit", "Criticality")

APP_HISTORY_SQL = _ACCEPTED_KEYED + """
, ordered AS (SELECT *, """ + ", ".join(
    f'lag("{t}") OVER w AS "p_{t}"' for t in _TRACKED
) + """, row_number() OVER w AS rn FROM acc
  WINDOW w AS (PARTITION BY app_key ORDER BY extract_ts, loaded_at, rec_id)),
opens AS (SELECT * FROM ordered WHERE rn = 1 OR """ + " OR ".join(
    f'"{t}" IS DISTINCT FROM "p_{t}"' for t in _TRACKED
) + """)
SELECT app_key, rec_id, """ + ", ".join(f'"{t}"' for t in _TRACKED) + """, extract_ts AS valid_from,
  lead(extract_ts) OVER (PARTITION BY app_key ORDER BY extract_ts, loaded_at, rec_id) AS valid_to,
  lead(extract_ts) OVER (PARTITION BY app_key ORDER BY extract_ts, loaded_at, rec_id) IS NULL AS is_current
FROM opens"""

CALLER_RULE_VIOLATIONS_SQL = _with(APP_VIOLATIONS_CTE) + f"""
, fmt AS (SELECT * FROM bind_codes WHERE rule_code = 'DQ1' AND trim(Action, ' ') IN ('Reject', 'Warning'))
SELECT * FROM v
UNION ALL
SELECT 'run-0001', u.Data_Source_Name, u.Application_Name, u.Table_Name, u.Attribute_Name, 'DQ1', c.rec_id,
  c.val, 'ER1', u.Action, u.Attribute_Name || ' column has outer spaces', '2025-07-01 00:00:00', u.Priority
FROM {_APP_CELLS} c JOIN fmt u ON u.Attribute_Name = c.attr WHERE c.val IS NOT NULL AND c.val <> trim(c.val, ' ')"""

# ------------------------------------------------------------ streaming
HOURLY_VIOLATION_COUNTS_SQL = _with(APP_VIOLATIONS_CTE) + """
SELECT time_bucket(INTERVAL 1 HOUR, r.extract_ts) AS window_start, v.Attribute_Name, trim(v.Action, ' ') AS severity,
  count(*)::BIGINT AS violations, count(DISTINCT v.Primary_key_val)::BIGINT AS records
FROM v JOIN app_records r ON r.rec_id = v.Primary_key_val GROUP BY 1, 2, 3"""

VIOLATION_COUNTS_BY_FILE_SQL = _with(APP_VIOLATIONS_CTE, _PER_RECORD, _REC_FLAGS) + """
SELECT src_file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE is_rej)::BIGINT AS rejected,
  count(*) FILTER (WHERE is_warn AND NOT is_rej)::BIGINT AS warned_only,
  count(*) FILTER (WHERE NOT is_warn AND NOT is_rej)::BIGINT AS clean
FROM flags GROUP BY src_file"""

STORE_RECONCILIATION_SQL = """
WITH hi AS (SELECT RunID, arg_max(started_at, attempt) AS since FROM dq_runs GROUP BY RunID),
copies AS (SELECT *, count(*) AS n FROM violation_log GROUP BY ALL),
flagged AS (SELECT c.*, (hi.since IS NULL OR (c.Run_Timestamp || '+00')::TIMESTAMPTZ >= hi.since) AS counts
            FROM copies c LEFT JOIN hi ON hi.RunID = c.RunID)
SELECT RunID, sum(n)::BIGINT AS stored_rows, sum(n - 1)::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE NOT counts)::BIGINT AS stale_rows, count(*) FILTER (WHERE counts)::BIGINT AS counted_rows
FROM flagged GROUP BY RunID"""

VIOLATION_AGE_SQL = _with(_COUNTED_CTE) + """
, last AS (SELECT RunID, arg_max(status, attempt) AS st, arg_max(started_at, attempt) AS s, arg_max(Table_Name, attempt) AS t
           FROM dq_runs GROUP BY RunID),
latest AS (SELECT t AS Table_Name, arg_max(RunID, s) AS latest FROM last WHERE st = 'SUCCEEDED' GROUP BY t),
rows AS (SELECT c.*, l.latest FROM counted c LEFT JOIN latest l ON l.Table_Name IS NOT DISTINCT FROM c.Table_Name
         WHERE c.RunID IN (SELECT RunID FROM last WHERE st = 'SUCCEEDED'))
SELECT Table_Name, Primary_key_val, Attribute_Name, trim(Action, ' ') AS severity,
  min((Run_Timestamp || '+00')::TIMESTAMPTZ) AS first_seen, max((Run_Timestamp || '+00')::TIMESTAMPTZ) AS last_seen,
  count(DISTINCT RunID)::BIGINT AS runs, bool_or(RunID = latest) IS TRUE AS open
FROM rows GROUP BY 1, 2, 3, 4"""

# ------------------------------------------------------------ host inventory
def _own_label(table: str, attrs, label: str) -> str:
    """CTEs of one inventory under its own label: v, governed and passed."""
    return _BINDINGS_CTE + f""",
v AS ({_violations(table, attrs, label)}),
governed AS (SELECT DISTINCT Attribute_Name AS attr FROM bind WHERE Table_Name = '{label}' AND Attribute_Name IN {_in_list(attrs)}),
passed AS (SELECT c.rec_id, list_sort(list(c.attr || ':' || c.val)) AS toks
           FROM ({_cells(table, attrs)}) c JOIN governed g ON g.attr = c.attr WHERE c.val IS NOT NULL GROUP BY c.rec_id)"""


_HOSTS = _own_label("infra_records", INFRA_ATTRIBUTES, "INFRA_INV_T2")

INFRA_AUDIT_SQL = _with(_HOSTS, _AUDIT_CTE) + "SELECT * FROM audit"

BOTH_INVENTORIES_AUDIT_SQL = (
    f"SELECT * FROM ({_with(_own_label('app_records', APP_ATTRIBUTES, 'APP_INV_T1'), _AUDIT_CTE)} SELECT * FROM audit)"
    f" UNION ALL SELECT * FROM ({INFRA_AUDIT_SQL})"
)

INFRA_RECORDS_WITHOUT_REJECT_SQL = _with(_HOSTS) + f"""
SELECT r.* FROM infra_records r WHERE r.rec_id NOT IN (SELECT Primary_key_val FROM {_REJECTS})"""

INFRA_RECORDS_WITH_REJECT_SQL = _with(_HOSTS) + f"""
SELECT r.*, x.reject_attributes FROM infra_records r JOIN {_REJECTS} x ON x.Primary_key_val = r.rec_id"""

HOSTS_WITHOUT_ACCEPTED_APP_SQL = f"""
WITH hosts AS (SELECT rec_id, HostName, trim(AppID, ' ') AS app_key FROM ({INFRA_RECORDS_WITHOUT_REJECT_SQL})),
ok AS (SELECT DISTINCT trim(AppID, ' ') AS app_key FROM ({RECORDS_WITHOUT_REJECT_SQL})),
known AS (SELECT DISTINCT trim(AppID, ' ') AS app_key FROM app_records)
SELECT *, CASE WHEN coalesce(app_key, '') = '' THEN 'no_id'
               WHEN app_key IN (SELECT app_key FROM known WHERE app_key IS NOT NULL) THEN 'app_rejected' ELSE 'app_unknown' END AS reason
FROM hosts WHERE coalesce(app_key, '') = '' OR app_key NOT IN (SELECT app_key FROM ok WHERE app_key IS NOT NULL)"""

# ------------------------------------------------------------ repairs and monthly loads
REJECTED_RECORD_REPAIRS_SQL = _ACCEPTED_KEYED + f"""
, bad AS (SELECT rec_id, trim(AppID, ' ') AS app_key, extract_ts FROM app_records
          WHERE rec_id IN (SELECT Primary_key_val FROM {_REJECTS})),
fixes AS (SELECT b.rec_id, a.rec_id AS repaired_by, (epoch_us(a.extract_ts) - epoch_us(b.extract_ts)) // 1000000 AS repair_seconds,
            row_number() OVER (PARTITION BY b.rec_id ORDER BY a.extract_ts, a.loaded_at, a.rec_id) AS rn
          FROM bad b JOIN acc a ON a.app_key = b.app_key AND a.extract_ts > b.extract_ts)
SELECT b.*, f.repaired_by, f.repair_seconds FROM bad b LEFT JOIN fixes f ON f.rec_id = b.rec_id AND f.rn = 1"""

MONTHLY_LOADS_SQL = _ACCEPTED_KEYED + f"""
, loads AS (SELECT date_trunc('month', loaded_at) AS m, count(*) AS lines,
              count(*) FILTER (WHERE rec_id NOT IN (SELECT Primary_key_val FROM {_REJECTS})) AS accepted FROM app_records GROUP BY 1),
seen AS (SELECT l.m, a.*, date_trunc('month', a.loaded_at) = l.m AS is_new FROM loads l JOIN acc a ON date_trunc('month', a.loaded_at) <= l.m),
ranked AS (SELECT *, row_number() OVER (PARTITION BY m, app_key ORDER BY extract_ts DESC, loaded_at DESC, rec_id DESC) AS rn,
             bool_or(is_new) OVER (PARTITION BY m, app_key) AS touched, bool_and(is_new) OVER (PARTITION BY m, app_key) AS first_seen FROM seen),
masters AS (SELECT m, count(*) FILTER (WHERE first_seen) AS inserted,
              count(*) FILTER (WHERE NOT first_seen AND is_new) AS replaced,
              count(*) FILTER (WHERE touched AND NOT is_new) AS kept, count(*) AS master_rows FROM ranked WHERE rn = 1 GROUP BY m),
steps AS (SELECT m, row_number() OVER w AS rn, """ + ", ".join(
    f'"{t}" IS DISTINCT FROM lag("{t}") OVER w AS "c_{t}"' for t in _TRACKED
) + """ FROM seen WINDOW w AS (PARTITION BY m, app_key ORDER BY extract_ts, loaded_at, rec_id)),
histories AS (SELECT m, count(*) AS history_rows FROM steps WHERE rn = 1 OR """ + " OR ".join(f'"c_{t}"' for t in _TRACKED) + """ GROUP BY m)
SELECT l.m::DATE AS load_month, l.lines, l.accepted, coalesce(inserted, 0) AS inserted, coalesce(replaced, 0) AS replaced,
  coalesce(kept, 0) AS kept, coalesce(master_rows, 0) AS master_rows, coalesce(history_rows, 0) AS history_rows
FROM loads l LEFT JOIN masters USING (m) LEFT JOIN histories USING (m)"""

# ------------------------------------------------------------ configuration over time
_BINDING = "Data_Source_Name, Application_Name, Table_Name, Attribute_Name, Rules_Applicable, Action, Priority"

_VERSIONS_CTE = f"""
pubs AS (SELECT published_at, row_number() OVER (ORDER BY published_at DESC) AS age FROM (SELECT DISTINCT published_at FROM dq_binding_versions)),
vbind AS (SELECT DISTINCT published_at, {_BINDING} FROM dq_binding_versions),
vusable AS (SELECT * FROM vbind WHERE trim(Action, ' ') IN ('Reject', 'Warning')
            AND list_contains(list_transform(string_split(Rules_Applicable, '|'), lambda x: trim(x, ' ')), 'DQ6'))
"""

BINDING_CHANGES_SQL = _with(_VERSIONS_CTE) + f"""
, newer AS (SELECT {_BINDING} FROM vbind WHERE published_at = (SELECT published_at FROM pubs WHERE age = 1)),
older AS (SELECT {_BINDING} FROM vbind WHERE published_at = (SELECT published_at FROM pubs WHERE age = 2)),
single AS (SELECT *, true AS in_new FROM (SELECT * FROM newer EXCEPT SELECT * FROM older)
           UNION ALL SELECT *, false FROM (SELECT * FROM older EXCEPT SELECT * FROM newer))
SELECT *, CASE WHEN bool_or(in_new) OVER w AND NOT bool_and(in_new) OVER w THEN 'changed' WHEN in_new THEN 'added' ELSE 'removed' END AS change
FROM single WINDOW w AS (PARTITION BY Data_Source_Name, Application_Name, Table_Name, Attribute_Name)"""

BINDING_CHANGE_IMPACT_SQL = _with(_VERSIONS_CTE) + f"""
, broken AS (SELECT c.rec_id, p.age, u.Attribute_Name, trim(u.Action, ' ') AS severity
             FROM {_APP_CELLS} c JOIN vusable u ON u.Attribute_Name = c.attr JOIN pubs p USING (published_at) WHERE c.val IS NULL AND p.age <= 2),
judged AS (SELECT r.rec_id, a.age, count(b.rec_id) AS n,
             coalesce(list_sort(list(DISTINCT b.Attribute_Name) FILTER (WHERE b.severity = 'Reject')), []) AS rej
           FROM app_records r CROSS JOIN (VALUES (1), (2)) a(age) LEFT JOIN broken b ON b.rec_id = r.rec_id AND b.age = a.age GROUP BY 1, 2),
outcomes AS (SELECT *, CASE WHEN len(rej) > 0 THEN 'rejected' WHEN n > 0 THEN 'warned' ELSE 'clean' END AS outcome FROM judged)
SELECT o.rec_id, o.outcome AS old_outcome, n.outcome AS new_outcome, o.rej AS old_reject_attributes, n.rej AS new_reject_attributes
FROM outcomes o JOIN outcomes n ON n.rec_id = o.rec_id AND n.age = 1 AND o.age = 2 WHERE o.outcome <> n.outcome"""

VIOLATIONS_IN_FORCE_SQL = _with(_VERSIONS_CTE) + f"""
, placed AS (SELECT r.rec_id, max(p.published_at) AS published_at FROM app_records r JOIN pubs p ON p.published_at <= r.loaded_at GROUP BY 1)
SELECT 'run-0001' AS RunID, u.Data_Source_Name, u.Application_Name, u.Table_Name, u.Attribute_Name, 'DQ6' AS inComingRule,
  c.rec_id AS Primary_key_val, 'null' AS ErrVal, 'ER6' AS ErrCd, u.Action, u.Attribute_Name || ' column has null value' AS ErrMsg,
  '2025-07-01 00:00:00' AS Run_Timestamp, u.Priority, u.published_at
FROM {_APP_CELLS} c JOIN placed p ON p.rec_id = c.rec_id
JOIN vusable u ON u.Attribute_Name = c.attr AND u.published_at = p.published_at WHERE c.val IS NULL"""

STORED_RUN_REPORT_SQL = _with(_COUNTED_CTE) + """
SELECT RunID, Data_Source_Name, Application_Name, Table_Name, Attribute_Name, inComingRule,
  Primary_key_val, ErrVal, ErrCd, Action, ErrMsg, Run_Timestamp
FROM counted WHERE RunID = (SELECT RunID FROM dq_runs GROUP BY RunID ORDER BY count(*) DESC, RunID LIMIT 1)"""

# ------------------------------------------------------------ repairs, published hosts, new tables
_OWN_KEY = "CASE WHEN trim(AppID, ' ') <> '' AND upper(trim(AppID, ' ')) <> 'APP-9999999' THEN trim(AppID, ' ') END"
_FILLS = {a: f"""(list_contains(x.reject_attributes, '{a}') AND e."{a}" IS NOT NULL)""" for a in APP_ATTRIBUTES}

REPAIRED_RECORDS_SQL = _with(APP_VIOLATIONS_CTE) + f"""
, e AS (SELECT rec_id, """ + ", ".join(
    f"""CASE WHEN {_OWN_KEY} IS NOT NULL THEN last_value("{a}" IGNORE NULLS) OVER w END AS "{a}" """ for a in APP_ATTRIBUTES
) + f""" FROM app_records WINDOW w AS (PARTITION BY {_OWN_KEY} ORDER BY extract_ts, loaded_at, rec_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
done AS (SELECT {", ".join(f"r.{c}" for c in META)}, """ + ", ".join(
    f"""CASE WHEN {_FILLS[a]} THEN e."{a}" ELSE r."{a}" END AS "{a}" """ for a in APP_ATTRIBUTES
) + """, list_sort(list_filter([""" + ", ".join(f"CASE WHEN {_FILLS[a]} THEN '{a}' END" for a in APP_ATTRIBUTES) + f"""], lambda a: a IS NOT NULL)) AS filled, x.reject_attributes
  FROM app_records r JOIN {_REJECTS} x ON x.Primary_key_val = r.rec_id JOIN e ON e.rec_id = r.rec_id)
SELECT * EXCLUDE (reject_attributes), filled = reject_attributes AS accepted FROM done"""

HOST_INVENTORY_SQL = f"""
WITH hosts AS (SELECT *, trim(HostName, ' ') AS host_key FROM ({INFRA_RECORDS_WITHOUT_REJECT_SQL}) WHERE trim(HostName, ' ') <> ''),
latest AS (SELECT *, trim(AppID, ' ') AS app_key, {_OWN_KEY} AS own FROM hosts
           QUALIFY row_number() OVER (PARTITION BY host_key ORDER BY extract_ts DESC, loaded_at DESC, rec_id DESC) = 1),
apps AS (SELECT * FROM ({APP_MASTER_SQL}))
SELECT h.host_key, h.rec_id, h.extract_ts, h.Environment, h.OSName, h.DataCenter, h.SupportGroup, h.app_key,
  a.rec_id AS app_rec_id, a.AppFullName, a.AppOwner, a.AppStatus, a.BusinessUnit, a.Criticality
FROM latest h LEFT JOIN apps a ON a.app_key = h.own"""


def _judged_files(table: str, attrs) -> str:
    return f"""
SELECT '{table}' AS table_name, f.src_file, f.day AS extract_day, f.lines, len(f.gone)::BIGINT AS missing_lines,
  coalesce((SELECT list({{'first': lo, 'last': hi}} ORDER BY lo) FROM
    (SELECT min(l) AS lo, max(l) AS hi FROM (SELECT l, l - row_number() OVER (ORDER BY l) AS g FROM (SELECT unnest(f.gone) AS l)) GROUP BY g)), []) AS gaps,
  (SELECT coalesce(list_sort(list(c.attr)), []) FROM (SELECT attr, m FROM {table}_nulls n WHERE n.src_file = f.src_file) c
   JOIN (SELECT n.attr, sum(n.m) AS pm, sum(p.lines) AS pn FROM {table}_nulls n JOIN {table}_files p USING (src_file)
         WHERE p.day BETWEEN f.day - 90 AND f.day - 1 GROUP BY 1) b USING (attr)
   WHERE c.m > f.lines * (pm / pn) + 3 * sqrt(f.lines * (pm / pn) * (1 - pm / pn))) AS alarms
FROM {table}_files f"""


def _file_ctes(table: str, attrs) -> str:
    return f"""
{table}_files AS (SELECT src_file, min(extract_ts)::DATE AS day, count(*) AS lines,
    list_filter(range(2, max(src_line) + 1), lambda l: NOT list_contains(list(DISTINCT src_line), l)) AS gone FROM {table} GROUP BY 1),
{table}_nulls AS (SELECT r.src_file, c.attr, count(*) FILTER (WHERE c.val IS NULL) AS m
    FROM {table} r JOIN ({_cells(table, attrs)}) c USING (rec_id) GROUP BY 1, 2)"""


JUDGED_FILES_SQL = _with(_file_ctes("app_records", APP_ATTRIBUTES), _file_ctes("infra_records", INFRA_ATTRIBUTES)) + " UNION ALL ".join(
    _judged_files(t, a) for t, a in (("app_records", APP_ATTRIBUTES), ("infra_records", INFRA_ATTRIBUTES))
)

DRAFTED_BINDINGS_SQL = f"""
WITH cells AS (SELECT c.attr, c.val IS NULL AS gone, r.loaded_at < TIMESTAMP '2025-04-01' AS early FROM app_records r JOIN {_APP_CELLS} c USING (rec_id)),
counts AS (SELECT attr, count(*) FILTER (WHERE early) AS n, count(*) FILTER (WHERE early AND gone) AS m, count(*) FILTER (WHERE NOT early AND gone) AS late FROM cells GROUP BY 1),
drafts AS (SELECT *, CASE WHEN n > 0 AND 100 * m <= 5 * n THEN 'Reject' WHEN n > 0 AND 100 * m <= 20 * n THEN 'Warning' END AS action FROM counts)
SELECT attr AS Attribute_Name, action AS Action, n AS lines_before, m AS missing_before, CASE WHEN action IS NULL THEN 0 ELSE late END AS violations FROM drafts"""
