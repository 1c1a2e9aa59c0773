"""Allow and block lists for URLs, matched through hash prefixes with built-in functions only.

A URL is expanded into every host suffix and path prefix that could be a rule. These expressions
meet the rules in an equi-join on the first bytes of their SHA-256, so the work per URL does not
grow with the list. A hit counts once the full digests agree.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    explode,
    flatten,
    least,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tidemill.llm.frames import join_lookup

RULES_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has the columns of `RULES`. A rule fits its host and all subdomains, where the path
    starts with its own. The longest rule wins, then the one with the longer host, then a block.
    Where none fits, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and fits no rule. Repeated rows
    and null ids are judged like any others, other columns are ignored, and no pages give no rows.
    However long a URL is, it is expanded only as far as the longest rule reaches. A rule with a
    null path fits all paths, and one without a host or a known verdict is refused.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("a hash prefix has 1 to 7 bytes")
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    url = coalesce("url", lit(""))
    expressions = (
        pages.select(
            "page_id",
            "url",
            _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
        .select(
            "*",
            posexplode_outer(
                _url_lookup_expressions(_get_expansion_limits(rules))
            ).alias("number", "expression"),
        )
        .withColumn("digest", sha2("expression", 256))
        .withColumn("prefix", _hash_prefix(col("digest"), prefix_bytes))
    )
    index = _group_rules_by_hash_prefix(rules, prefix_bytes)
    hits = join_lookup(expressions, index, "prefix", spread_by=struct("page_id", "url"))
    confirmed = F.filter("candidates", lambda rule: rule["digest"] == col("digest"))
    judged = hits.groupBy("page_id", "url", "host", "path").agg(
        F.max(array_max(confirmed)).alias("winner"),
        count_if(coalesce("number", lit(0)) == 0).alias("copies"),
    )
    return judged.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "page_id",
        "url",
        "host",
        "path",
        col("winner.rule").alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _get_expansion_limits(rules: DataFrame) -> Row:
    """Find how far URLs need expanding, and the lengths at which rules end inside a segment."""
    usable = (length("host") > 0) & col("verdict").isin(ALLOW, BLOCK)
    reach = rules.agg(
        count_if(~usable.eqNullSafe(True)).alias("unusable"),
        coalesce(F.max(size(split("host", r"\."))), lit(1)).alias("labels"),
        coalesce(F.max(regexp_count("path", lit("/"))), lit(0)).alias("slashes"),
        collect_set(when(~col("path").endswith("/"), length("path"))).alias("lengths"),
    ).first()
    if reach.unusable:
        raise ValueError(
            f"{reach.unusable} rules lack a host or the verdict {ALLOW} or {BLOCK}"
        )
    return reach


def _url_lookup_expressions(reach: Row) -> Column:
    host, path = col("host"), col("path")

    def one_to(last: Column, limit: int) -> Column:
        return F.filter(sequence(lit(0), least(last, lit(limit))), lambda n: n > 0)

    suffixes = transform(
        one_to(size(split(host, r"\.")), reach.labels),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )
    folders = transform(
        one_to(regexp_count(path, lit("/")), reach.slashes),
        lambda n: concat(call_function("substring_index", path, lit("/"), n), lit("/")),
    )
    cuts = transform(
        lit(sorted(reach.lengths)).cast("array<int>"), lambda n: left(path, n)
    )
    prefixes = array_union(folders, cuts)
    return flatten(
        transform(
            prefixes, lambda prefix: transform(suffixes, lambda s: concat(s, prefix))
        )
    )


def _group_rules_by_hash_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """List the few rules that share each hash prefix, as structs that sort by precedence."""
    expression = concat("host", "path")
    digest = sha2(expression, 256)
    candidate = struct(
        length(expression).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        expression.alias("rule"),
        "verdict",
        digest.alias("digest"),
    )
    by_prefix = rules.groupBy(_hash_prefix(digest, prefix_bytes).alias("prefix"))
    return by_prefix.agg(collect_set(candidate).alias("candidates"))


def _hash_prefix(digest: Column, prefix_bytes: int) -> Column:
    return conv(substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("bigint")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
