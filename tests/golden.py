"""A tiny hand-made data set with hand-derived results (all rows are made up for the tests).

User 1 appears in every source; user 2 has negative amounts, bill time 0, no
browsing and outgoing bank rows only; user 10 has no bills and sorts before 2
as text; user 11 is unlabelled and the only one with sex 0; user 12 is
unlabelled and appears only in bills.
"""

from pyspark.sql import functions as F

from arrears import schemas as S

FILES = {
    "user_info_train.txt": ["1,1,2,3,1,2", "2,2,2,4,1,4", "10,1,4,3,3,1"],
    "user_info_test.txt": ["11,0,3,2,2,0"],
    "bill_detail_train.txt": [
        "1,100,7,10.5,8.0,50.0,12.0,1.0,2,9.0,0.0,0.0,30.0,20.0,0",
        "1,200,3,4.0,9.5,40.0,15.0,2.0,1,11.0,0.5,0.25,25.0,20.0,1",
        "2,0,4,-3.0,-1.0,10.0,-2.0,0.0,0,-4.0,-0.5,0.0,-6.0,0.0,0",
    ],
    "bill_detail_test.txt": ["12,150,2,1.0,1.0,5.0,1.0,0.5,1,2.0,0.0,0.0,8.0,3.0,0"],
    "browse_history_train.txt": ["1,90,100,1", "1,95,50,4", "10,80,7,2"],
    "browse_history_test.txt": ["11,70,5,1"],
    "loan_time_train.txt": ["1,300", "2,310", "10,320"],
    "loan_time_test.txt": ["11,330"],
    "overdue_train.txt": ["1,0", "2,1", "10,0"],
    "bank_detail_train.txt": ["1,10,0,12.0,1", "1,30,0,14.0,0", "1,50,1,5.0,0", "2,40,1,7.5,0"],
    "usersID_test.txt": ["11", "12"],
}

WIDE_CSV = [
    "1,200,7,10.5,9.5,50.0,15.0,2.0,2,11.0,0.5,0.25,30.0,20.0,1,150,5,1,2,3,1,2,300",
    "10,,0,0.0,0.0,0.0,0.0,0.0,0,0.0,0.0,0.0,0.0,0.0,0,7,2,1,4,3,3,1,320",
    "11,,0,0.0,0.0,0.0,0.0,0.0,0,0.0,0.0,0.0,0.0,0.0,0,5,1,0,3,2,2,0,330",
    "12,150,2,1.0,1.0,5.0,1.0,0.5,1,2.0,0.0,0.0,8.0,3.0,0,0,0,0,0,0,0,0,",
    "2,,4,0.0,0.0,10.0,0.0,0.0,0,0.0,0.0,0.0,0.0,0.0,0,0,0,2,2,4,1,4,310",
]


def raw_lines(spark, files=FILES):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _cast(value: str, dtype):
    if value == "":
        return None
    if dtype.typeName() == "double":
        return float(value)
    return int(value)


def tables(spark, files=FILES):
    out = {}
    for table in S.TABLE_COLUMNS:
        schema = S.table_schema(table)
        rows = []
        for name, lines in files.items():
            if not name.startswith(table):
                continue
            split = "test" if "_test" in name else "train"
            for line in lines:
                vals = [_cast(v, f.dataType) for v, f in zip(line.split(","), schema.fields)]
                if table in S.SPLIT_TABLES:
                    vals.append(split)
                rows.append(tuple(vals))
        out[table] = spark.createDataFrame(rows, schema)
    return out


def parse_wide_line(line: str):
    vals = line.split(",")
    return tuple(_cast(v, f.dataType) for v, f in zip(vals, S.WIDE_SCHEMA.fields))


def by_user(df):
    return {r[S.KEY]: r for r in df.collect()}


def dummy(col: str):
    return F.col("dummies")[col]
