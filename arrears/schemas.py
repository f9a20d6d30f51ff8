"""Declared schemas and column groups of the credit-risk inputs and outputs.

Every table is read with an explicit schema; nothing is inferred.  Column
spellings ``minimun_repay`` and ``avaliable_balance`` are kept as the source
files have them.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "userid"
SPLIT = "split"

PROFILE_CODES = ["sex", "occupation", "education", "marriage", "household"]

BILL_COLUMNS = [
    "tm_encode_3",
    "bank_id",
    "prior_account",
    "prior_repay",
    "credit_limit",
    "account_balance",
    "minimun_repay",
    "consume_count",
    "account",
    "adjust_account",
    "circulated_interest",
    "avaliable_balance",
    "cash_limit",
    "repay_state",
]
BILL_AMOUNTS = [
    "prior_account",
    "prior_repay",
    "credit_limit",
    "account_balance",
    "minimun_repay",
    "account",
    "adjust_account",
    "circulated_interest",
    "avaliable_balance",
    "cash_limit",
]
BROWSE_COLUMNS = ["tm_encode_2", "browse_data", "browse_tag"]
BANK_COLUMNS = ["tm_encode", "trade_type", "trade_amount", "salary_tag"]
LOAN_COLUMNS = ["loan_time"]
LABEL_COLUMNS = ["label"]

# Categorical columns one-hot encoded by the feature jobs, in output order.
CATEGORICAL = PROFILE_CODES + ["repay_state"]

_TYPES = {
    "userid": T.LongType(),
    "sex": T.IntegerType(),
    "occupation": T.IntegerType(),
    "education": T.IntegerType(),
    "marriage": T.IntegerType(),
    "household": T.IntegerType(),
    "tm_encode_3": T.LongType(),
    "bank_id": T.IntegerType(),
    "consume_count": T.IntegerType(),
    "repay_state": T.IntegerType(),
    "tm_encode_2": T.LongType(),
    "browse_data": T.IntegerType(),
    "browse_tag": T.IntegerType(),
    "tm_encode": T.LongType(),
    "trade_type": T.IntegerType(),
    "trade_amount": T.DoubleType(),
    "salary_tag": T.IntegerType(),
    "loan_time": T.LongType(),
    "label": T.IntegerType(),
    "split": T.StringType(),
}
for _c in BILL_AMOUNTS:
    _TYPES[_c] = T.DoubleType()


def spark_type(column: str) -> T.DataType:
    """Declared Spark type of an input column."""
    return _TYPES[column]


def struct(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, spark_type(c), True) for c in columns])


# Columns of each typed table after the key, in file order.
TABLE_COLUMNS = {
    "user_info": PROFILE_CODES,
    "bill_detail": BILL_COLUMNS,
    "browse_history": BROWSE_COLUMNS,
    "bank_detail": BANK_COLUMNS,
    "loan_time": LOAN_COLUMNS,
    "overdue": LABEL_COLUMNS,
}

# Tables whose rows carry the file split they came from.
SPLIT_TABLES = ["user_info", "bill_detail", "browse_history", "bank_detail", "loan_time"]

# Time column of each event table.
TIME_COLUMN = {
    "bill_detail": "tm_encode_3",
    "browse_history": "tm_encode_2",
    "bank_detail": "tm_encode",
}


def table_schema(name: str, with_split: bool = True) -> T.StructType:
    """Schema of a typed input table: key, its columns and, if present, split."""
    cols = [KEY] + TABLE_COLUMNS[name]
    if with_split and name in SPLIT_TABLES:
        cols = cols + [SPLIT]
    return struct(cols)


# Sources of the mixed raw-record directory: file-name prefix -> typed table.
RAW_SOURCES = {
    "user": "user_info",
    "bill": "bill_detail",
    "browse": "browse_history",
    "loan": "loan_time",
}
# Prefixes whose records the wide-table build skips without checking them.
IGNORED_SOURCES = ["bank", "usersID", "overdue"]

# The 23-column wide table: key, bill maxima, browse sums, profile codes, loan time.
WIDE_COLUMNS = [KEY] + BILL_COLUMNS + ["browse_data", "browse_tag"] + PROFILE_CODES + ["loan_time"]
WIDE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType(), True)]
    + [T.StructField(c, spark_type(c), True) for c in BILL_COLUMNS]
    + [T.StructField("browse_data", T.LongType(), True), T.StructField("browse_tag", T.LongType(), True)]
    + [T.StructField(c, T.IntegerType(), True) for c in PROFILE_CODES]
    + [T.StructField("loan_time", T.LongType(), True)]
)

SCORE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType(), True), T.StructField("probability", T.DoubleType(), True)]
)

# Numeric feature columns of the encoded feature tables, in vector order.
NULLS_NUMERIC = [c for c in BILL_COLUMNS if c not in ("bank_id", "repay_state")] + [
    "browse_data",
    "browse_tag",
    "loan_time",
    "time",
    "f3",
    "f4",
]
ZEROS_NUMERIC = [c for c in BILL_COLUMNS if c != "repay_state"] + [
    "browse_data",
    "browse_tag",
    "loan_time",
    "time",
    "f3",
    "f4",
]
