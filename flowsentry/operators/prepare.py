"""Feature preparation: feature selection, binary target, category codes, a reproducible
stratified split and z-score scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsentry.operators.frames import bounded_broadcast
from flowsentry.schemas import CATEGORY_FEATURES, FLOW_FEATURES


def select_features(flows: DataFrame, label: str = "label") -> DataFrame:
    """id, the 42 features in stored order, and the label; identity and category columns dropped."""
    return flows.select("id", *FLOW_FEATURES, label)


def binarize_label(flows: DataFrame, category: str = "attack_cat") -> DataFrame:
    """is_attack = 0 only when the category is exactly 'Normal'; anything else (null too) is 1."""
    is_attack = F.when(F.col(category).eqNullSafe(F.lit("Normal")), F.lit(0)).otherwise(F.lit(1))
    return flows.withColumn("is_attack", is_attack.cast("int"))


def encode_categories(flows: DataFrame, columns: list[str] = CATEGORY_FEATURES) -> DataFrame:
    """Code table (column_name, value, code): distinct values in ascending order get 0..k-1,
    and a null row gets k, the code for null and for values unseen at fit time.

    The distinct values are a small aggregate; codes are numbered per column.
    """
    from pyspark.sql import Window

    pairs = flows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias(
            "kv"
        )
    ).select("kv.column_name", "kv.value")
    distinct = pairs.filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    coded = distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
    k = coded.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("code"))
    spine = flows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    nulls = spine.join(k, "column_name", "left").select(
        "column_name", F.lit(None).cast("string").alias("value"), F.coalesce(F.col("code"), F.lit(0)).alias("code")
    )
    return coded.unionByName(nulls)


MAX_CODES = 100_000


def collect_codes(codes: DataFrame) -> dict[str, dict]:
    """The fitted code table as {column: {value: code, None: k}}.

    Like a fitted string indexer, the vocabulary is a model parameter held on the driver;
    it is bounded by the number of distinct protocol, service and state names.
    """
    rows = codes.limit(MAX_CODES + 1).collect()
    if len(rows) > MAX_CODES:
        raise ValueError("category vocabulary too large to hold as model parameters")
    out: dict[str, dict] = {}
    for r in rows:
        out.setdefault(r["column_name"], {})[r["value"]] = int(r["code"])
    return out


def apply_codes(df: DataFrame, codes: dict[str, dict], columns: list[str] = CATEGORY_FEATURES) -> DataFrame:
    """Replace each category column by its integer code; null and unseen values get k."""
    out = {}
    for c in columns:
        mapping = codes.get(c, {None: 0})
        k = mapping.get(None, len([v for v in mapping if v is not None]))
        pairs = [x for v, code in mapping.items() if v is not None for x in (F.lit(v), F.lit(float(code)))]
        lookup = F.create_map(*pairs) if pairs else None
        coded = F.try_element_at(lookup, F.col(c)) if lookup is not None else F.lit(None)
        out[c] = F.when(F.col(c).isNull(), F.lit(float(k))).otherwise(F.coalesce(coded, F.lit(float(k))))
    return df.withColumns(out)


def split_flows(
    flows: DataFrame, test: float = 0.2, seed: int = 42, stratify: bool = True, label: str = "label"
) -> DataFrame:
    """Assign each id to 'train' or 'test'; per label exactly floor(test*n + 0.5) are test.

    Rows are ordered by a seeded 64-bit hash of id (id breaks ties), so the split depends
    only on ids, labels and the seed. The top 16 hash bits form buckets; bucket sizes per
    label are a small table whose running totals show which buckets are wholly test or
    wholly train. Only the one boundary bucket per label is ranked row by row.
    """
    keyed = _hashed(flows, seed, F.col(label) if stratify else F.lit(0), label)
    buckets = _hash_buckets(keyed, test)
    kind = (
        F.when(F.col("__upto") <= F.col("__k"), F.lit("test"))
        .when(F.col("__before") >= F.col("__k"), F.lit("train"))
        .otherwise(F.lit("edge"))
    )
    buckets = buckets.select("__s", "__b", kind.alias("__kind"), (F.col("__k") - F.col("__before")).alias("__m"))
    tagged = keyed.join(bounded_broadcast(buckets, 1 << 18), ["__s", "__b"])
    plain = tagged.filter(F.col("__kind") != "edge").withColumn("part", F.col("__kind"))
    edge = tagged.filter(F.col("__kind") == "edge")
    from pyspark.sql import Window

    we = Window.partitionBy("__s", "__b").orderBy("__lo", "id")
    edge = edge.withColumn(
        "part", F.when(F.row_number().over(we) <= F.col("__m"), F.lit("test")).otherwise(F.lit("train"))
    )
    return plain.unionByName(edge).select("id", label, "part")


def _hashed(flows: DataFrame, seed: int, stratum: Column, label: str) -> DataFrame:
    """id, label and stratum with the seeded hash of the id, its top 16 bits and the rest."""
    keyed = flows.select("id", label, stratum.alias("__s"), F.xxhash64(F.col("id"), F.lit(seed)).alias("__h"))
    return keyed.withColumn("__b", F.shiftrightunsigned("__h", 48)).withColumn(
        "__lo", F.col("__h").bitwiseAND(F.lit((1 << 48) - 1))
    )


def _hash_buckets(keyed: DataFrame, test: float) -> DataFrame:
    """Per stratum and bucket: rows before it and up to its end, and the size of the stratum's test part."""
    from pyspark.sql import Window

    sizes = keyed.groupBy("__s", "__b").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("__s").orderBy("__b")
    totals = Window.partitionBy("__s")
    return sizes.select(
        "__s",
        "__b",
        (F.sum("__n").over(w) - F.col("__n")).alias("__before"),
        F.sum("__n").over(w).alias("__upto"),
        F.floor(F.lit(test) * F.sum("__n").over(totals) + F.lit(0.5)).alias("__k"),
    )


def in_test_part(flows: DataFrame, test: float = 0.2, seed: int = 42, label: str = "label") -> Column:
    """Whether a row is in the test part of `split_flows`, as a condition on id and a label of few values.

    The last test row of each label is looked up, so that wide rows need no join with their part.
    """
    from pyspark.sql import Window

    keyed = _hashed(flows, seed, F.col(label), label)
    ends = _hash_buckets(keyed, test).where("__before < __k and __k <= __upto").select("__s", "__b", (F.col("__k") - F.col("__before")).alias("__m"))
    order = Window.partitionBy("__s").orderBy("__lo", "id")
    last = keyed.join(F.broadcast(ends), ["__s", "__b"]).withColumn("__r", F.row_number().over(order)).where("__r = __m")
    # With the sign bit flipped, signed numbers sort as unsigned ones.
    unsigned = F.xxhash64(F.col("id"), F.lit(seed)).bitwiseXOR(F.lit(-(1 << 63)))
    found = F.lit(False)
    for r in last.select("__s", "__h", "id").collect():
        end = F.lit(r["__h"] ^ -(1 << 63))
        found |= (F.col(label) == r["__s"]) & ((unsigned < end) | (unsigned == end) & (F.col("id") <= r["id"]))
    return found


def fit_scaler(train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column over the training rows (one aggregate).

    A deviation of 0 (or no value) is replaced by 1. Only 2 numbers per column reach the
    driver.
    """
    row = train.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    out = {}
    for i, c in enumerate(columns):
        mean = row[f"m{i}"]
        dev = row[f"s{i}"]
        out[c] = (float(mean) if mean is not None else 0.0, float(dev) if dev not in (None, 0.0) else 1.0)
    return out


def apply_scaler(df: DataFrame, scaler: dict[str, tuple[float, float]]) -> DataFrame:
    """z = (value - mean) / deviation for every scaled column; null stays null."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in scaler.items()})


def standardize_long(df: DataFrame, scaler: dict[str, tuple[float, float]], key: str = "id") -> DataFrame:
    """(id, feature, z) rows of the scaled columns."""
    scaled = apply_scaler(df.select(key, *scaler.keys()), scaler)
    return scaled.select(
        key,
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("z")) for c in scaler])).alias("kv"),
    ).select(key, "kv.feature", "kv.z")


def model_inputs(flows: DataFrame, codes: dict[str, dict]) -> DataFrame:
    """Flows with coded categories and every null feature counted as 0."""
    coded = apply_codes(flows, codes)
    return coded.fillna(0.0, subset=FLOW_FEATURES)

