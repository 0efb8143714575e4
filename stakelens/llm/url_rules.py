"""Block or allow web addresses, by a list and by rules mined from what the list decides.

A list names sites and parts of sites. Addresses that no entry fits are judged by
association rules: Spark's FP-growth finds combinations of traits (site, first folder, file
ending, ...) that mostly go with one verdict among the listed addresses. An address has at
most one value for each trait, so it holds a bounded number of combinations however long it
is, and at most ``2 ** traits / support`` combinations can be frequent in any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
#: Least share of the listed addresses that a rule's combination and verdict must occur in.
SUPPORT = 0.005
#: Least share of the addresses with a combination that must have the rule's verdict.
CONFIDENCE = 0.8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest entry of ``rules`` that fits, or NULL.

    An entry is a host with the beginning of a path, such as ``example.org/blog/``. It fits
    its host and all hosts below it.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, folder = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + folder)
        found = F.when(fits, rule).otherwise(found)
    return found


def url_traits(url: Column) -> Column:
    """The traits of an address, each with its name; digits are all alike."""
    host, path = host_of(url), path_of(url)
    labels = F.split(host, r"\.")
    folder = F.split(path, "/")
    number = lambda part: F.regexp_replace(part, "[0-9]+", "0")
    traits = {
        "top": F.element_at(labels, -1),
        "site": F.array_join(F.slice(labels, -2, 2), "."),
        "below": F.when(F.size(labels) > 2, F.try_element_at(labels, F.lit(1))),
        "folder": number(F.when(F.size(folder) > 2, F.try_element_at(folder, F.lit(2)))),
        "ending": F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1),
        "asks": F.array_join(F.array_sort(F.array_distinct(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), 1))), "&"),
    }
    named = [F.when(value != "", F.concat(F.lit(f"{name}="), value)) for name, value in traits.items()]
    return F.when(host != "", F.array_compact(F.array(*named))).otherwise(F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``(traits, verdict, confidence, support)`` from ``labelled(url, verdict)``.

    Rows without a verdict teach nothing; without any verdict there are no rules.
    """
    verdict = F.concat(F.lit("verdict="), "verdict")
    known = labelled.where("verdict is not null and url is not null").select(F.array_append(url_traits(F.col("url")), verdict).alias("items"))
    found = FPGrowth(minSupport=support, minConfidence=confidence).fit(known).associationRules
    told = F.element_at("consequent", 1)
    rules = found.where(told.startswith("verdict=")).select(
        F.array_sort("antecedent").alias("traits"), F.substring_index(told, "=", -1).alias("verdict"), "confidence", "support"
    )
    return rules


def _best_rule(index: Mapping[str, list[tuple]], traits: list[str]) -> str | None:
    """The verdict of the strongest rule all of whose traits are present.

    ``index`` files each rule under one of its traits, so only rules that share it are tried.
    """
    present = set(traits)
    fitting = [rule for trait in present for rule in index.get(trait, ()) if rule[-1] <= present]
    return max(fitting, key=lambda rule: rule[:-1])[-2] if fitting else None


def rule_index(rules: list[tuple]) -> dict[str, list[tuple]]:
    """Rules ``(traits, verdict, confidence, support)``, each under its rarest trait."""
    uses: dict[str, int] = {}
    for traits, *_ in rules:
        for trait in traits:
            uses[trait] = uses.get(trait, 0) + 1
    index: dict[str, list[tuple]] = {}
    for traits, verdict, confidence, support in rules:
        if traits:
            rule = (confidence, support, -len(traits), sorted(traits), verdict, frozenset(traits))
            index.setdefault(min(traits, key=lambda t: (uses[t], t)), []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: Mapping[str, str], support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``rules`` maps the entries of the list to ``block`` or ``allow``. Where none fits, the
    mined rule with the highest confidence decides; of equally sure ones the one with more
    support, then the one with fewer traits. Addresses without a fitting rule are allowed, among them NULL and texts without
    ``://``. Columns of ``pages`` with the names of the four new ones are replaced.
    """
    url = F.col("url")
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, said) for rule, said in rules.items()], F.lit(None).cast("string"))
    listed = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    listed = listed.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules)).withColumn("verdict", verdict)
    index = rule_index([tuple(r) for r in mine_rules(listed.select("url", "verdict"), support, confidence).collect()])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, str] = {}
        for batch in batches:
            known = known if len(known) < 100_000 else {}
            said = []
            for given, traits in zip(batch.column("verdict").to_pylist(), batch.column("url_traits").to_pylist(), strict=True):
                if given is None:
                    key = tuple(traits)
                    if key not in known:
                        known[key] = _best_rule(index, traits) or ALLOW
                    given = known[key]
                said.append(given)
            kept = batch.drop_columns(["url_traits"])
            yield kept.set_column(kept.schema.get_field_index("verdict"), "verdict", pa.array(said, pa.string()))

    return listed.withColumn("url_traits", url_traits(url)).mapInArrow(judge, listed.schema)
