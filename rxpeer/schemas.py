"""Column lists and schemas of the tables rxpeer reads and writes."""

from pyspark.sql import types as T

# The prescribing fact table, in stored order.
PRESCRIBING_COLUMNS = (
    "practice", "year", "month",
    "bnf_code", "bnf_name", "vmp_nm", "amp_nm",
    "bnf_chapter", "bnf_section", "bnf_paragraph", "bnf_subparagraph",
    "total_items", "total_quantity", "actual_cost", "published_at",
)

PRESCRIBING_SCHEMA = T.StructType([
    T.StructField("practice", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("bnf_code", T.StringType()),
    T.StructField("bnf_name", T.StringType()),
    T.StructField("vmp_nm", T.StringType()),
    T.StructField("amp_nm", T.StringType()),
    T.StructField("bnf_chapter", T.IntegerType()),
    T.StructField("bnf_section", T.IntegerType()),
    T.StructField("bnf_paragraph", T.IntegerType()),
    T.StructField("bnf_subparagraph", T.IntegerType()),
    T.StructField("total_items", T.LongType()),
    T.StructField("total_quantity", T.DecimalType(18, 3)),
    T.StructField("actual_cost", T.DecimalType(18, 2)),
    T.StructField("published_at", T.TimestampType()),
])

# An extract keeps the facts without published_at and adds the month date.
EXTRACT_COLUMNS = (
    "practice", "year", "month", "date",
    "bnf_code", "bnf_name", "vmp_nm", "amp_nm",
    "bnf_chapter", "bnf_section", "bnf_paragraph", "bnf_subparagraph",
    "total_items", "total_quantity", "actual_cost",
)

REGISTER_COLUMNS = (
    "PracNo", "PracticeName", "Address1", "Address2", "Address3", "Postcode", "LCG",
)

REGISTER_SCHEMA = T.StructType(
    [T.StructField("PracNo", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in REGISTER_COLUMNS[1:]]
)

# Register columns carried onto a practice measure by the register join.
REGISTER_LABELS = ("PracticeName", "Address1", "LCG")

MEASURE_COMPONENTS = (
    "numerator_items", "denominator_items", "numerator_spend", "denominator_spend",
)

PRACTICE_MEASURE_COLUMNS = ("practice", "date", *MEASURE_COMPONENTS, "measure")

REGISTERED_MEASURE_COLUMNS = (*PRACTICE_MEASURE_COLUMNS, *REGISTER_LABELS)

# Typed columns of a parsed release line (the facts without published_at).
RELEASE_FIELD_TYPES = {
    "practice": T.LongType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "bnf_code": T.StringType(),
    "bnf_name": T.StringType(),
    "vmp_nm": T.StringType(),
    "amp_nm": T.StringType(),
    "bnf_chapter": T.IntegerType(),
    "bnf_section": T.IntegerType(),
    "bnf_paragraph": T.IntegerType(),
    "bnf_subparagraph": T.IntegerType(),
    "total_items": T.LongType(),
    "total_quantity": T.DecimalType(18, 3),
    "actual_cost": T.DecimalType(18, 2),
}

PRACTICE_MEASURE_SCHEMA = T.StructType([
    T.StructField("practice", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("numerator_items", T.LongType()),
    T.StructField("denominator_items", T.LongType()),
    T.StructField("numerator_spend", T.DecimalType(28, 2)),
    T.StructField("denominator_spend", T.DecimalType(28, 2)),
    T.StructField("measure", T.DoubleType()),
])

# A parsed release line: its key and typed fields.
RELEASE_ROW_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(k, v) for k, v in RELEASE_FIELD_TYPES.items()])

# A raw text line of a release or register file.
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([*LINE_SCHEMA.fields, T.StructField("reason", T.StringType())])
