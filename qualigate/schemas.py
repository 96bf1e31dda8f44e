"""Fixed schemas of the configuration tables and of the reports.

Records have whatever columns their extract carries; everything the check
produces has a fixed shape so that downstream readers can rely on it even
when a run finds nothing.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Lineage labels carried by every binding and copied onto its violations.
LABEL_COLUMNS = ("Data_Source_Name", "Application_Name", "Table_Name")

# The seven columns that make up one binding row.
BINDING_COLUMNS = LABEL_COLUMNS + (
    "Attribute_Name",
    "Rules_Applicable",
    "Action",
    "Priority",
)

# Severities a binding may carry, after its action is trimmed of spaces.
REJECT = "Reject"
WARNING = "Warning"
SEVERITIES = (REJECT, WARNING)

VIOLATION_COLUMNS = (
    "RunID",
    "Data_Source_Name",
    "Application_Name",
    "Table_Name",
    "Attribute_Name",
    "inComingRule",
    "Primary_key_val",
    "ErrVal",
    "ErrCd",
    "Action",
    "ErrMsg",
    "Run_Timestamp",
    "Priority",
)

VIOLATION_SCHEMA = StructType(
    [
        StructField(c, LongType() if c == "Primary_key_val" else StringType(), True)
        for c in VIOLATION_COLUMNS
    ]
)

# The violation report is the violation table without its Priority.
REPORT_COLUMNS = VIOLATION_COLUMNS[:-1]

AUDIT_COLUMNS = (
    "RunId",
    "table_name",
    "primary_key_val",
    "Rejected_attributes",
    "Pass_attribute",
    "Warning_attributes",
    "inComingRule",
)

AUDIT_SCHEMA = StructType(
    [
        StructField(c, LongType() if c == "primary_key_val" else StringType(), True)
        for c in AUDIT_COLUMNS
    ]
)

# Columns every inventory extract carries in front of its attributes.
RECORD_META_COLUMNS = ("rec_id", "src_file", "src_line", "extract_ts", "loaded_at")


def attribute_columns(columns):
    """Data attributes of a record table: every column but the delivery metadata."""
    return [c for c in columns if c not in RECORD_META_COLUMNS]
