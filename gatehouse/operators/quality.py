"""Data-quality checks: duplicate keys, orphaned references and declared rules."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_list(keys) -> list[str]:
    """Key columns from a list or a comma list; blanks are ignored, none is an error."""
    items = keys.split(",") if isinstance(keys, str) else list(keys)
    cols = [k.strip() for k in items if k and k.strip()]
    if not cols:
        raise ValueError("no key columns given")
    return cols


def find_duplicates(df: DataFrame, keys, limit: int = 100, count_col: str = "dup_count") -> DataFrame:
    """Key groups holding more than one row, largest first, ties by key with NULLs first.

    NULL keys form one group of their own, as in GROUP BY.
    """
    cols = key_list(keys)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)
    order = [F.col(count_col).desc()] + [F.col(c).asc_nulls_first() for c in cols]
    return groups.orderBy(*order).limit(limit)


def find_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, limit: int = 100) -> DataFrame:
    """Foreign-key values matching no parent key, with their row counts, largest first.

    Child rows are counted per value before the anti join, so the join sees
    one row per distinct value. A NULL value matches nothing and is reported.
    """
    counts = child.groupBy(F.col(fk).alias("orphan_value")).agg(F.count(F.lit(1)).alias("row_count"))
    keys = parent.select(F.col(pk).alias("_pk")).distinct()
    orphans = counts.join(keys, counts["orphan_value"] == keys["_pk"], "left_anti")
    return orphans.orderBy(F.col("row_count").desc(), F.col("orphan_value").asc_nulls_first()).limit(limit)


def reference_summary(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row on how well ``fk`` refers to ``pk``, also for an empty child.

    ``checked_rows`` have a value; ``orphan_rows`` match no parent exactly and
    hold ``orphan_values`` distinct values; ``orphan_rows_caseless`` match none
    either when text compares without case and trailing spaces. Rows are
    counted per value before the joins.
    """
    is_text = dict(child.dtypes)[fk] == "string"
    folded = lambda c: F.rtrim(F.lower(c)) if is_text else c
    values = child.filter(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    exact = parent.select(F.col(pk).alias("value")).distinct().withColumn("_exact", F.lit(True))
    near = parent.select(folded(F.col(pk)).alias("_key")).distinct().withColumn("_near", F.lit(True))
    found = values.join(exact, "value", "left").withColumn("_key", folded(F.col("value"))).join(near, "_key", "left")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    orphan = F.col("_exact").isNull()
    return found.agg(
        total(F.lit(True)).alias("checked_rows"), total(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_values"),
        total(F.col("_near").isNull()).alias("orphan_rows_caseless"),
    )


@dataclass
class Rules:
    """Declared rules of a table, checked by :func:`check_constraints`.

    ``checks`` maps a rule name to the condition a row must meet; as in SQL,
    a NULL condition passes. ``foreign_keys`` maps a column to the parent
    frame and its key column.
    """

    not_null: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    checks: dict[str, Column] = field(default_factory=dict)
    primary_key: list[str] = field(default_factory=list)
    unique: list[list[str]] = field(default_factory=list)
    foreign_keys: dict[str, tuple[DataFrame, str]] = field(default_factory=dict)


def _row_rules(rules: Rules) -> list[tuple[str, Column]]:
    """Name and breach condition of each rule that a row can be judged by alone."""
    return [
        *((f"not_null:{c}", F.col(c).isNull()) for c in rules.not_null),
        *((f"max_length:{c}", F.length(F.col(c)) > n) for c, n in rules.max_length.items()),
        *((f"check:{name}", ~cond) for name, cond in rules.checks.items()),
    ]


def with_broken_rules(df: DataFrame, rules: Rules, out: str = "broken_rules") -> DataFrame:
    """Add the names of all rules each row breaks, ascending; an empty array for a row that keeps them all.

    The names are those of :func:`check_constraints`. All rows that share a
    repeated key break its rule. Only repeated keys and distinct parent keys
    are joined, so the rows never multiply.
    """
    broken = _row_rules(rules)
    unique = [("unique:" + ",".join(cols), cols) for cols in rules.unique]
    if rules.primary_key:
        name = "primary_key:" + ",".join(rules.primary_key)
        broken += [(name, F.col(c).isNull()) for c in rules.primary_key]
        unique.append((name, rules.primary_key))
    judged = df
    for i, (name, cols) in enumerate(unique):
        renamed = [F.col(c).alias(f"_key{i}_{k}") for k, c in enumerate(cols)]
        repeated = df.groupBy(*renamed).agg(F.count(F.lit(1)).alias(f"_rows{i}")).filter(F.col(f"_rows{i}") > 1)
        judged = judged.join(repeated, [F.col(c) == F.col(f"_key{i}_{k}") for k, c in enumerate(cols)], "left")
        broken.append((name, F.col(f"_rows{i}").isNotNull()))
    for i, (c, (parent, key)) in enumerate(rules.foreign_keys.items()):
        keys = parent.select(F.col(key).alias(f"_parent{i}")).distinct()
        judged = judged.join(keys, F.col(c) == F.col(f"_parent{i}"), "left")
        broken.append((f"foreign_key:{c}", F.col(c).isNotNull() & F.col(f"_parent{i}").isNull()))
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in broken]))
    return judged.select(*(F.col(c) for c in df.columns), F.sort_array(F.array_distinct(names)).alias(out))


def load_checked(df: DataFrame, rules: Rules, accepted_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows that keep every rule to one new table and the others, whole with ``broken_rules``, to another.

    Returns both tables as stored. Neither path may exist yet: a load that was
    stopped runs again into a new folder.
    """
    spark = df.sparkSession
    judged = with_broken_rules(df, rules).persist(StorageLevel.DISK_ONLY)
    judged.filter(F.size("broken_rules") > 0).write.parquet(quarantine_path)
    judged.filter(F.size("broken_rules") == 0).drop("broken_rules").write.parquet(accepted_path)
    judged.unpersist()
    return spark.read.schema(df.schema).parquet(accepted_path), spark.read.schema(judged.schema).parquet(quarantine_path)


def check_constraints(df: DataFrame, rules: Rules) -> DataFrame:
    """One row per rule, always present: ``rule`` and ``violations``.

    Row rules are counted in one aggregation; keys are checked by grouping,
    and references by an anti join of the distinct child values.
    """
    row_rules = _row_rules(rules)
    parts: list[DataFrame] = []
    if row_rules:
        aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, cond) in enumerate(row_rules)]
        one = df.agg(*aggs)
        stack = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(row_rules))
        parts.append(one.selectExpr(f"stack({len(row_rules)}, {stack}) as (rule, violations)"))
    if rules.primary_key:
        pk = rules.primary_key
        g = df.groupBy(*pk).agg(F.count(F.lit(1)).alias("_n"))
        bad = F.greatest(*[F.col(c).isNull() for c in pk]) if len(pk) > 1 else F.col(pk[0]).isNull()
        parts.append(
            g.agg(F.sum(F.when(bad | (F.col("_n") > 1), F.col("_n"))).alias("violations")).select(
                F.lit("primary_key:" + ",".join(pk)).alias("rule"), "violations"
            )
        )
    for cols in rules.unique:
        nn = df
        for c in cols:
            nn = nn.filter(F.col(c).isNotNull())
        g = nn.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            g.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n"))).alias("violations")).select(
                F.lit("unique:" + ",".join(cols)).alias("rule"), "violations"
            )
        )
    for c, (parent, pk) in rules.foreign_keys.items():
        counts = df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        keys = parent.select(F.col(pk).alias("_pk")).distinct()
        orphans = counts.join(keys, counts["_v"] == keys["_pk"], "left_anti")
        parts.append(orphans.agg(F.sum("_n").alias("violations")).select(F.lit(f"foreign_key:{c}").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))
