"""Allow or block pages using host and path rules, without joining pages to rules."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    split_part,
    struct,
    substr,
    substring_index,
    transform,
    xxhash64,
)

from snapfold.llm.cascade import build_cascade
from snapfold.llm.steps import stored
from snapfold.llm.words import ascii_lower

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = 5_000_000,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, its matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule takes precedence, then the one with the longer host, then a block rule. If no rule
    matches, the rule is null and the verdict is ``default``.

    Each page has a candidate key for every rule that could match it. A Bloom filter cascade over
    all candidate keys identifies exactly which are rules, so pages are never shuffled. Each shard
    of ``rules_per_cascade`` rules gets its own cascade and pass, which bounds the broadcast size.

    A URL that is null or lacks ``://`` has an empty host and path. Rules without a host or a known
    verdict are ignored, and a null path matches every path. Duplicate pages each get a verdict. The
    four result columns replace any existing columns with the same names.
    """
    valid_rules = stored(_prepare_rules(rules), "url-rules")
    shapes = valid_rules.select("verdict", "labels", "path_length").distinct().collect()
    url = coalesce("url", lit(""))
    annotated = pages.select(
        struct("*").alias("page"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        array().cast("array<string>").alias("fitting"),
    )
    keys = _candidate_keys(shapes)
    all_keys = annotated.select(explode(keys).alias("key"))
    num_shards = math.ceil(valid_rules.count() / rules_per_cascade)
    for shard in range(num_shards):
        shard_keys = valid_rules.filter(
            pmod(xxhash64("key"), num_shards) == shard
        ).select("key")
        matched_keys = build_cascade(shard_keys, all_keys).listed_among(keys)
        annotated = stored(annotated, "judged-urls") if shard else annotated
        annotated = annotated.withColumn("fitting", concat("fitting", matched_keys))

    best_match = array_max(transform("fitting", _precedence))
    result_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": best_match["rule"],
        "verdict": coalesce(best_match["verdict"], lit(default)),
    }
    passthrough_columns = {
        name: col("page")[name] for name in pages.drop(*result_columns).columns
    }
    return annotated.select(
        [
            column.alias(name)
            for name, column in (passthrough_columns | result_columns).items()
        ]
    )


def _rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return concat(verdict, lit(" "), host, path)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Return each distinct valid rule's key and shape (verdict, host label count, path length)."""
    verdict = col("verdict")
    host = col("host")
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(verdict.isin(ALLOW, BLOCK) & host.rlike(r"\A[^/]+\z"))
    valid_rules = valid_rules.filter((path == "") | path.startswith("/"))
    return valid_rules.select(
        _rule_key(verdict, ascii_lower(host), path).alias("key"),
        verdict,
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
    ).distinct()


def _candidate_keys(shapes: list[tuple[str, int, int]]) -> Column:
    """Build a URL's candidate keys by truncating its host and path to each rule shape.

    The number of shapes is bounded by the length of the longest rule, regardless of the rule count.
    """

    def build_key(shape: Column) -> Column:
        verdict, num_labels, path_length = (
            split_part(shape, lit(" "), lit(n)) for n in (1, 2, 3)
        )
        host_suffix = call_function(
            "substring_index", "host", lit("."), -num_labels.cast("int")
        )
        return _rule_key(verdict, host_suffix, left("path", path_length.cast("int")))

    serialized_shapes = ",".join(
        f"{verdict} {num_labels} {path_length}"
        for verdict, num_labels, path_length in shapes
    )
    return array_distinct(transform(split(lit(serialized_shapes), ","), build_key))


def _precedence(key: Column) -> Column:
    """Convert a rule key to a struct that sorts the highest-precedence rule last."""
    verdict = substring_index(key, " ", 1)
    rule = substr(key, length(verdict) + 2)
    return struct(
        length(rule).alias("length"),
        length(substring_index(rule, "/", 1)).alias("host_length"),
        (verdict == BLOCK).alias("blocks"),
        rule.alias("rule"),
        verdict.alias("verdict"),
    )
