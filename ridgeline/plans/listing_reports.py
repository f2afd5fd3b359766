"""Reports over the listing tables: cleaning steps, profiles, audits and drift.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
``train_listings`` and ``score_listings`` Parquet tables, and returns a DataFrame.
Row-level results are lazy Spark plans; per-column summaries come from one
aggregate pass each and are small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.units import parse_quantity
from ridgeline.operators.dedup import copy_groups, dedup_exact as _dedup_exact
from ridgeline.operators.quantiles import approx_quantiles, exact_medians
from ridgeline.operators.row_index import with_row_index
from ridgeline.plans.training import drop_columns as _drop_columns, kept_rows, parsed_rows
from ridgeline.sources.stage import release, stage
from ridgeline.sources.tables import read_table
from ridgeline.spec import CAR_LISTINGS, LISTING_COLUMNS, ListingSpec

SPEC = CAR_LISTINGS


def _train(spark, d) -> DataFrame:
    return read_table(spark, d, "train_listings")


def _score(spark, d) -> DataFrame:
    return read_table(spark, d, "score_listings")


def long_form(row: DataFrame, items: list[tuple], schema: list[str]) -> DataFrame:
    """Turn one wide aggregate row into one row per item; items are tuples of Columns."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(item, schema)]) for item in items]
    return row.select(F.explode(F.array(*structs)).alias("_r")).select(*[F.col(f"_r.{n}") for n in schema])


# Shapes and schemas ----------------------------------------------------------


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the raw training and score tables."""
    frames = []
    for name in ("train_listings", "score_listings"):
        df = read_table(spark, tables_dir, name)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
            )
        )
    return frames[0].unionByName(frames[1])


def schema_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the score table carries every training column with the same type."""
    train, score = _train(spark, tables_dir), _score(spark, tables_dir)
    score_types = {f.name: f.dataType.simpleString() for f in score.schema.fields}
    rows = []
    for f in train.schema.fields:
        t, s = f.dataType.simpleString(), score_types.get(f.name)
        rows.append((f.name, t, s, s is not None and s == t))
    return spark.createDataFrame(rows, "column_name string, train_type string, score_type string, compatible boolean")


def feature_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The role of each training column: key, label, dropped, numeric or categorical, by its type."""
    train = _train(spark, tables_dir)
    numeric = ListingSpec.for_table(train).numeric
    rows = []
    for i, c in enumerate(train.columns, start=1):
        if c == SPEC.key:
            role = "key"
        elif c == SPEC.label:
            role = "label"
        elif c in SPEC.dropped:
            role = "dropped"
        elif c in numeric:
            role = "numeric"
        else:
            role = "categorical"
        rows.append((c, i, role))
    return spark.createDataFrame(rows, "column_name string, position int, role string")


# Parsing ---------------------------------------------------------------------


def _parse_report(spark, tables_dir, column, value_name) -> DataFrame:
    rule = SPEC.units[column]
    frames = []
    for source, name in (("train", "train_listings"), ("score", "score_listings")):
        df = read_table(spark, tables_dir, name)
        frames.append(
            df.select(
                F.lit(source).alias("source"),
                SPEC.key,
                column,
                parse_quantity(F.col(column), rule, column).alias(value_name),
            )
        )
    return frames[0].unionByName(frames[1])


def parse_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse_report(spark, tables_dir, "mileage", "mileage_value")


def parse_engine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse_report(spark, tables_dir, "engine", "engine_value")


def parse_max_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse_report(spark, tables_dir, "max_power", "power_value")


# Deduplication -----------------------------------------------------------------


def dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows that repeat no earlier row on every column but row_id."""
    return _dedup_exact(_train(spark, tables_dir), SPEC.key)


def dedup_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First training row of each group equal on everything but row_id and price."""
    return kept_rows(_train(spark, tables_dir), SPEC)


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept training rows numbered 0..n-1 in row_id order."""
    kept = kept_rows(_train(spark, tables_dir), SPEC).select(SPEC.key)
    return with_row_index(kept, SPEC.key)


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows without name and torque; a missing column is an error."""
    return _drop_columns(_train(spark, tables_dir), SPEC.dropped)


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the training file repeats: rows, after each dedup, conflicting groups."""
    train = _train(spark, tables_dir)
    groups = copy_groups(train, SPEC.key, SPEC.label)
    return groups.agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_labels").cast("bigint").alias("n_after_exact"),
        F.count(F.lit(1)).alias("n_after_features"),
        F.count_if(F.col("n_labels") > 1).alias("n_conflicting_groups"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_after_exact", F.lit(0)).cast("bigint").alias("n_after_exact"),
        "n_after_features",
        "n_conflicting_groups",
    )


def conflicting_price_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of the same car with more than one price, and the price training keeps."""
    groups = copy_groups(_train(spark, tables_dir), SPEC.key, SPEC.label)
    return groups.where(F.col("n_labels") > 1).select(
        F.col("first_key").alias("first_row_id"),
        "n_rows",
        F.col("n_labels").cast("bigint").alias("n_prices"),
        F.col("min_label").alias("min_price"),
        F.col("max_label").alias("max_price"),
        F.col("kept_label").alias("kept_price"),
    )


def raw_spelling_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows that are one car once units are parsed, though their raw text differs."""
    parsed = parsed_rows(_train(spark, tables_dir), SPEC)
    key_cols = [c for c in parsed.columns if c not in (SPEC.key, SPEC.label)]
    return (
        parsed.groupBy(*key_cols)
        .agg(F.min(SPEC.key).alias("first_row_id"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
        .select("first_row_id", "n_rows")
    )


# Profiles ----------------------------------------------------------------------


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps per column of the kept, parsed training rows, and whether it needs filling."""
    parsed = parsed_rows(_train(spark, tables_dir), SPEC)
    cols = [c for c in parsed.columns if c != SPEC.key]
    row = parsed.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    items = [(F.lit(c), F.lit(i + 1), F.col(f"n{i}"), F.col(f"n{i}") > 0) for i, c in enumerate(cols)]
    out = long_form(row, items, ["column_name", "position", "n_null", "has_gap"])
    return out.select("column_name", F.col("position").cast("int"), F.col("n_null").cast("bigint"), "has_gap")


def median_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each numeric column of the kept, parsed training rows."""
    cols = list(SPEC.median_columns)
    made: list[str] = []
    parsed = stage(parsed_rows(_train(spark, tables_dir), SPEC).select(*cols), "parsed-rows", made)
    found = exact_medians(parsed, cols)
    release(spark, made)
    rows = [(c, found[c][0], found[c][1]) for c in cols]
    return spark.createDataFrame(rows, "column_name string, n_values bigint, median double")


def numeric_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, range, mean, spread and exact median of each numeric column before filling."""
    cols = list(SPEC.median_columns)
    made: list[str] = []
    parsed = stage(parsed_rows(_train(spark, tables_dir), SPEC).select(*cols), "parsed-rows", made)
    medians = exact_medians(parsed, cols)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.count_if(x.isNull()).alias(f"z{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_pop(x).alias(f"s{i}"),
        ]
    row = parsed.agg(*aggs).first()
    release(spark, made)
    rows = [
        (c, row[f"n{i}"], row[f"z{i}"], row[f"lo{i}"], row[f"hi{i}"], row[f"m{i}"], row[f"s{i}"], medians[c][1])
        for i, c in enumerate(cols)
    ]
    return spark.createDataFrame(
        rows,
        "column_name string, n_values bigint, n_null bigint, min double, max double, mean double, "
        "stddev_pop double, median double",
    )


def null_profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of gaps per listing column in the training and the score table."""
    cols = list(LISTING_COLUMNS)
    train = _train(spark, tables_dir).select(F.lit(True).alias("_train"), *cols)
    score = _score(spark, tables_dir).select(F.lit(False).alias("_train"), *cols)
    both = train.unionByName(score)
    # One projection decides each cell's gap once; the aggregate then only counts.
    gaps = both.select(
        "_train",
        *[
            # Unit text the parse rules reject fails the job, as it does when parsing.
            (parse_quantity(F.col(c), SPEC.units[c], c) if c in SPEC.units else F.col(c)).isNull().alias(f"g{i}")
            for i, c in enumerate(cols)
        ],
    )
    is_train = F.col("_train")
    aggs = [F.count_if(is_train).alias("_nt"), F.count_if(~is_train).alias("_ns")]
    for i, c in enumerate(cols):
        gap = F.col(f"g{i}")
        aggs += [F.count_if(is_train & gap).alias(f"t{i}"), F.count_if(~is_train & gap).alias(f"s{i}")]
    row = gaps.agg(*aggs)
    items = []
    for i, c in enumerate(cols):
        ts = F.try_divide(F.col(f"t{i}"), F.col("_nt"))
        ss = F.try_divide(F.col(f"s{i}"), F.col("_ns"))
        items.append((F.lit(c), ts, ss, ss - ts))
    return long_form(row, items, ["column_name", "train_null_share", "score_null_share", "drift"])


def category_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per level of each text feature in training and score data (null is a level)."""

    def cells(df: DataFrame, source: str) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in SPEC.categorical])
        return df.select(F.explode(arr).alias("cell"), F.lit(source).alias("source")).select(
            "cell.column_name", "cell.level", "source"
        )

    both = cells(_train(spark, tables_dir), "train").unionByName(cells(_score(spark, tables_dir), "score"))
    return both.groupBy("column_name", "level").agg(
        F.count_if(F.col("source") == "train").alias("n_train"),
        F.count_if(F.col("source") == "score").alias("n_score"),
    )


# Approximate statistics ----------------------------------------------------------


def approx_feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians of the numeric columns (rank error about 0.25% of n)."""
    parsed = parsed_rows(_train(spark, tables_dir), SPEC)
    cols = list(SPEC.median_columns)
    found = approx_quantiles(parsed, cols, [0.5])
    return spark.createDataFrame([(c, found[c][0]) for c in cols], "column_name string, approx_median double")


def approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per table (1% standard error)."""
    frames = [
        read_table(spark, tables_dir, name).agg(
            F.lit(name).alias("table_name"), F.approx_count_distinct("name", 0.01).cast("bigint").alias("approx_distinct")
        )
        for name in ("train_listings", "score_listings")
    ]
    return frames[0].unionByName(frames[1])


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of the priced training rows (rank error about 0.25% of n)."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    priced = _train(spark, tables_dir).where(F.col(SPEC.label).isNotNull())
    values = approx_quantiles(priced, [SPEC.label], probs)[SPEC.label]
    rows = [(p, None if v is None else int(v)) for p, v in zip(probs, values)]
    return spark.createDataFrame(rows, "q double, value bigint")


# Expected-result SQL (DuckDB) for the reports above, over views named like the tables. ---

_COPY_KEY = (
    "name, year, km_driven, fuel, seller_type, transmission, owner, mileage, engine, max_power, torque, seats"
)
_DECIMAL_SQL = r"' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_NAN_SQL = "' *[+-]?[nN][aA][nN]'"


def _parse_sql(column: str, rest: str, empty_is_null: bool) -> str:
    empty = f"WHEN {rest} = '' THEN NULL " if empty_is_null else ""
    return (
        f"CASE WHEN {column} IS NULL THEN NULL "
        f"WHEN regexp_full_match({rest}, {_NAN_SQL}) THEN NULL "
        f"WHEN regexp_full_match({rest}, {_DECIMAL_SQL}) THEN CAST(ltrim({rest}) AS DOUBLE) "
        f"{empty}ELSE error('cannot parse {column}') END"
    )


MILEAGE_VALUE_SQL = _parse_sql("mileage", "rtrim(rtrim(mileage, ' kmpl'), ' km/kg')", False)
ENGINE_VALUE_SQL = _parse_sql("engine", "rtrim(engine, ' C')", False)
POWER_VALUE_SQL = _parse_sql("max_power", "rtrim(rtrim(max_power, ' bhp'), 'bhp')", True)

FIRST_OF_EXACT_COPIES_SQL = f"""
SELECT * FROM train_listings
QUALIFY row_number() OVER (PARTITION BY {_COPY_KEY}, selling_price ORDER BY row_id) = 1
"""

FIRST_OF_FEATURE_COPIES_SQL = f"""
SELECT * FROM train_listings
QUALIFY row_number() OVER (PARTITION BY {_COPY_KEY} ORDER BY row_id) = 1
"""

KEPT_ROW_INDEX_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_index
FROM ({FIRST_OF_FEATURE_COPIES_SQL})
"""

WITHOUT_NAME_AND_TORQUE_SQL = """
SELECT row_id, year, selling_price, km_driven, fuel, seller_type, transmission, owner,
       mileage, engine, max_power, seats
FROM train_listings
"""


def _parse_report_sql(column: str, value_name: str, expr: str) -> str:
    return f"""
SELECT source, row_id, {column}, {expr} AS {value_name}
FROM (SELECT 'train' AS source, row_id, {column} FROM train_listings
      UNION ALL SELECT 'score' AS source, row_id, {column} FROM score_listings)
"""


MILEAGE_VALUES_SQL = _parse_report_sql("mileage", "mileage_value", MILEAGE_VALUE_SQL)
ENGINE_VALUES_SQL = _parse_report_sql("engine", "engine_value", ENGINE_VALUE_SQL)
POWER_VALUES_SQL = _parse_report_sql("max_power", "power_value", POWER_VALUE_SQL)

_PARSED_KEPT_SQL = f"""
SELECT row_id, name, year, selling_price, km_driven, fuel, seller_type, transmission, owner,
       {MILEAGE_VALUE_SQL} AS mileage, {ENGINE_VALUE_SQL} AS engine, {POWER_VALUE_SQL} AS max_power,
       torque, seats
FROM ({FIRST_OF_FEATURE_COPIES_SQL})
"""

GAPS_PER_COLUMN_SQL = "WITH p AS (" + _PARSED_KEPT_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i}::INTEGER AS position, count(*) - count({c}) AS n_null, "
    f"count(*) - count({c}) > 0 AS has_gap FROM p"
    for i, c in enumerate(LISTING_COLUMNS, start=1)
)

_NUMERIC_COLUMNS = ("selling_price", "year", "km_driven", "mileage", "engine", "max_power", "seats")

EXACT_MEDIANS_SQL = "WITH p AS (" + _PARSED_KEPT_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n_values, median({c})::DOUBLE AS median FROM p"
    for c in _NUMERIC_COLUMNS
)

NUMERIC_SUMMARY_SQL = "WITH p AS (" + _PARSED_KEPT_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n_values, count(*) - count({c}) AS n_null, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, avg({c})::DOUBLE AS mean, "
    f"stddev_pop({c})::DOUBLE AS stddev_pop, median({c})::DOUBLE AS median FROM p"
    for c in _NUMERIC_COLUMNS
)

_GROUPS_SQL = f"""
SELECT min(row_id) AS first_row_id, count(*) AS n_rows,
       count(DISTINCT selling_price) + max(CASE WHEN selling_price IS NULL THEN 1 ELSE 0 END) AS n_prices,
       min(selling_price) AS min_price, max(selling_price) AS max_price,
       (list(selling_price ORDER BY row_id))[1] AS kept_price
FROM train_listings GROUP BY {_COPY_KEY}
"""

CONFLICTING_PRICE_GROUPS_SQL = f"SELECT * FROM ({_GROUPS_SQL}) WHERE n_prices > 1"

DUPLICATE_AUDIT_SQL = f"""
SELECT sum(n_rows)::BIGINT AS n_rows, sum(n_prices)::BIGINT AS n_after_exact,
       count(*) AS n_after_features, count(*) FILTER (WHERE n_prices > 1) AS n_conflicting_groups
FROM ({_GROUPS_SQL})
"""

SPELLING_COLLISIONS_SQL = f"""
SELECT min(row_id) AS first_row_id, count(*) AS n_rows
FROM ({_PARSED_KEPT_SQL})
GROUP BY {_COPY_KEY}
HAVING count(*) >= 2
"""

LEVEL_COUNTS_SQL = (
    "WITH cells AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {c} AS level, {int(t == 'train_listings')} AS t, "
        f"{int(t == 'score_listings')} AS s FROM {t}"
        for t in ("train_listings", "score_listings")
        for c in ("fuel", "seller_type", "transmission", "owner")
    )
    + "\n)\nSELECT column_name, level, sum(t)::BIGINT AS n_train, sum(s)::BIGINT AS n_score "
    "FROM cells GROUP BY column_name, level"
)


def _gap_sql(c: str) -> str:
    exprs = {"mileage": MILEAGE_VALUE_SQL, "engine": ENGINE_VALUE_SQL, "max_power": POWER_VALUE_SQL}
    return f"({exprs[c]}) IS NULL" if c in exprs else f"{c} IS NULL"


def _shares_sql(table: str) -> str:
    cols = ", ".join(f"avg(CASE WHEN {_gap_sql(c)} THEN 1.0 ELSE 0.0 END) AS {c}" for c in LISTING_COLUMNS)
    return f"SELECT {cols} FROM {table}"


GAP_SHARE_DRIFT_SQL = (
    f"WITH t AS ({_shares_sql('train_listings')}), s AS ({_shares_sql('score_listings')})\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, t.{c} AS train_null_share, s.{c} AS score_null_share, "
        f"s.{c} - t.{c} AS drift FROM t, s"
        for c in LISTING_COLUMNS
    )
)

TABLE_SHAPE_SQL = """
SELECT 'train_listings' AS table_name, (SELECT count(*) FROM train_listings) AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'train_listings')::INTEGER AS n_columns
UNION ALL
SELECT 'score_listings', (SELECT count(*) FROM score_listings),
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'score_listings')::INTEGER
"""

FEATURE_ROLES_SQL = """
SELECT column_name, ordinal_position::INTEGER AS position,
       CASE WHEN column_name = 'row_id' THEN 'key'
            WHEN column_name = 'selling_price' THEN 'label'
            WHEN column_name IN ('name', 'torque') THEN 'dropped'
            WHEN column_name IN ('year', 'km_driven', 'mileage', 'engine', 'max_power', 'seats') THEN 'numeric'
            ELSE 'categorical' END AS role
FROM information_schema.columns WHERE table_name = 'train_listings'
"""


def _spark_type_sql(column: str) -> str:
    return (
        f"CASE {column} WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' "
        f"WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' "
        f"ELSE lower({column}) END"
    )


SCHEMA_COMPATIBILITY_SQL = f"""
WITH t AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'train_listings'),
s AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'score_listings')
SELECT t.column_name, {_spark_type_sql('t.data_type')} AS train_type,
       CASE WHEN s.data_type IS NULL THEN NULL ELSE {_spark_type_sql('s.data_type')} END AS score_type,
       coalesce(s.data_type = t.data_type, false) AS compatible
FROM t LEFT JOIN s ON s.column_name = t.column_name
"""
