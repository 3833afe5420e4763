"""Spam table preparation: names from the side file, strict casts, vectors and splits.

The e-mail features arrive as a headerless file of strings (``spam_rows``: ``_c0`` ..
``_c57``) plus a side file of ``name: kind.`` lines (``spam_columns``).  The side file is
tiny and fixed (one line per column), so its cleaned names are read to the driver once and
used to build a single projection that renames and casts every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfit.functions.hashing import fold_of, split_label
from logfit.functions.names import check_distinct, clean_name_expr
from logfit.functions.numbers import strict_double
from logfit.operators import prep, vectors
from logfit.session import cut_lineage, read_table, shared_scratch
from logfit.sources.files import table_schema

LABEL = "labels"
SPLIT_SEED = 42
TRAIN_SHARE = 0.7
FOLD_SEED = 7
FOLDS = 3


def spam_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-file lines -> raw name, kind and a clean name with punctuation spelled out.

    The last column is the class and is named ``labels``.  Colliding clean names raise.
    """
    side = read_table(spark, data_dir, "spam_columns")
    raw = F.trim(F.substring_index("line", ":", 1))
    kind = F.regexp_replace(F.trim(F.regexp_extract("line", r"(?s)^[^:]*:(.*)$", 1)), r"\.$", "")
    last = F.max("position").over(Window.partitionBy())  # the side file has one line per column
    names = side.select(
        F.col("position").cast("int").alias("position"),
        raw.alias("raw_name"),
        kind.alias("kind"),
        F.when(F.col("position") == last, F.lit(LABEL)).otherwise(clean_name_expr(raw)).alias("clean_name"),
    )
    check_distinct([r["clean_name"] for r in names.orderBy("position").collect()])
    return names


def clean_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Clean names in column order (the schema of the typed table)."""
    rows = spam_column_names(spark, data_dir).orderBy("position").select("clean_name").collect()
    return [r["clean_name"] for r in rows]


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spam_rows")


def typed(raw: DataFrame, names: list[str], keep_key: bool = False) -> DataFrame:
    """Rename ``_cK`` to ``names[K]`` and cast to double, all in one projection."""
    cols = [strict_double(F.col(f"_c{k}")).alias(n) for k, n in enumerate(names)]
    if keep_key:
        cols.append(F.concat_ws(",", *[F.col(f"_c{k}") for k in range(len(names))]).alias("key"))
    return raw.select(*cols)


def spam_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spam row, repeats kept, all 58 columns renamed and cast (bad cells null)."""
    names = clean_names(spark, data_dir)
    out = typed(raw_rows(spark, data_dir), names)
    shown = ["word_freq_prize", "char_freq_semicolon", "caps_run_total", LABEL]
    first = [c for c in shown if c in names]
    return out.select(*first, *[c for c in names if c not in first])


def complete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no null in ``cols``."""
    return df.dropna(how="any", subset=cols)


def prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Complete typed rows with their split and cross-validation fold.

    Both come from a hash of the row's raw cells joined by ','; the key itself is dropped
    straight away, which also keeps later plans small.  Returns (table, feature names).
    """
    names = clean_names(spark, data_dir)
    df = complete(typed(raw_rows(spark, data_dir), names, keep_key=True), names)
    key = F.col("key")
    df = df.select(*names, split_label(SPLIT_SEED, key, TRAIN_SHARE).alias("split"),
                   fold_of(FOLD_SEED, key, FOLDS).alias("fold"))
    return df, names[:-1]


def spam_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: blank cells, '?' marks, other non-numbers and space-padded numbers."""
    names = spam_column_names(spark, data_dir).select("position", "clean_name")
    raw = raw_rows(spark, data_dir)
    n = len(raw.columns)
    report = prep.cast_report(raw, [f"_c{k}" for k in range(n)])
    report = report.withColumn("position", (F.substring("source", 3, 10).cast("int") + 1))
    return report.join(F.broadcast(names), "position").select(
        "position", "clean_name", "rows", "blank", "missing_mark", "other_bad", "padded"
    )


def table_schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of every column of the typed spam table."""
    names = clean_names(spark, data_dir)
    return table_schema(typed(raw_rows(spark, data_dir).limit(0), names))


def _dense(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    names = clean_names(spark, data_dir)
    df = complete(typed(raw_rows(spark, data_dir), names), names)
    return df, names


def spam_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows (repeats kept): label and the 57 features as one dense array."""
    df, names = _dense(spark, data_dir)
    return df.select(F.col(LABEL).alias("label"), vectors.feature_array(names[:-1]).alias("features"))


def spam_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows: size, non-zero indices and values, and the label."""
    dense = spam_dense_vectors(spark, data_dir)
    size, idx, vals = vectors.sparse_parts(F.col("features"))
    return dense.select("label", size, idx, vals)


def spam_sparse_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse rows expanded back to dense arrays, and whether each equals the dense form."""
    dense = spam_dense_vectors(spark, data_dir)
    size, idx, vals = vectors.sparse_parts(F.col("features"))
    both = dense.select("features", size, idx, vals)
    back = vectors.sparse_to_dense(F.col("size"), F.col("indices"), F.col("values"))
    return both.select(back.alias("dense"), (back == F.col("features")).alias("same"))


def spam_matrix_from_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number complete rows 0..n-1, list their non-zero (row, col, value) entries, rebuild rows."""
    df, names = _dense(spark, data_dir)
    feats = names[:-1]
    stored = cut_lineage(df.select(vectors.feature_array(feats).alias("f")), "features")  # so the cells are cast once
    numbered = prep.dense_ids(stored, "row")
    entries = numbered.select("row", F.posexplode("f").alias("col", "value")).where(F.col("value") != 0)
    return vectors.matrix_from_entries(entries, numbered, len(feats))


def spam_row_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, column sums and column non-zeros of the feature matrix, one pass."""
    df, names = _dense(spark, data_dir)
    return vectors.row_matrix_stats(vectors.assemble(df, names[:-1]), "features")


def spam_split_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the 70/30 split once as two Parquet folders and read both halves back.

    ``out_dir`` keeps the halves; a later run with the same folder replaces them.
    """
    df, feats = prepared(spark, data_dir)
    out = out_dir or shared_scratch(spark, "spam-split")
    cols = [LABEL, *feats]
    for part in ("train", "test"):
        df.where(F.col("split") == part).select(*cols).write.mode("overwrite").parquet(f"{out}/{part}")
    back = [spark.read.parquet(f"{out}/{p}").withColumn("split", F.lit(p)) for p in ("train", "test")]
    both = back[0].unionByName(back[1])
    shown = ["split", LABEL, "word_freq_prize", "caps_run_total"]
    return both.select(*shown, *[c for c in both.columns if c not in shown])
