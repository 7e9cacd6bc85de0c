"""Relabelling of metric samples by ordered rules plus constant installation labels."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.functions.labels import label, parse_labels, with_labels, without_label
from ferrule.operators.statsd import expand


@dataclass(frozen=True)
class RelabelRule:
    """Join ``source_labels`` with ';'; if ``regex`` matches the whole text, set ``target``.

    The replacement's ``$n``/``${n}`` take the regex captures (a missing one is
    ''); an empty result removes the target label. No match changes nothing.
    """

    source_labels: tuple[str, ...]
    target: str
    regex: str = "(.*)"
    replacement: str = "$1"


PORT_OF_INSTANCE = RelabelRule(("instance",), "port", r"(.*):(\d+)", "$2")
# Default rules: split the port off the instance, then replace the instance by the
# first capture of a group-less regex, which removes it.
DEFAULT_RULES = [
    PORT_OF_INSTANCE,
    RelabelRule(("instance",), "instance", ".*", "${1}"),
]
DEFAULT_STATIC = {"cluster": "airflow-swarm", "environment": "production"}


def apply_rule(labels: Column, rule: RelabelRule) -> Column:
    """Labels after one rule."""
    src = F.concat_ws(";", *[label(labels, s) for s in rule.source_labels])
    pattern = f"^(?:{rule.regex})$"
    groups = re.compile(pattern).groups
    value = expand(rule.replacement, src, pattern, groups)
    replaced = F.when(value == "", without_label(labels, rule.target)).otherwise(
        F.map_concat(without_label(labels, rule.target), F.create_map(F.lit(rule.target), value))
    )
    return F.when(src.rlike(pattern), replaced).otherwise(labels)


def relabelled(labels: Column, rules: list[RelabelRule] = DEFAULT_RULES, static_labels: dict[str, str] = DEFAULT_STATIC) -> Column:
    """A label map with static labels added where absent, then changed by the rules in order."""
    labels = with_labels(labels, static_labels, only_if_absent=True)
    for r in rules:
        labels = apply_rule(labels, r)
    return labels


def relabel(samples: DataFrame, rules: list[RelabelRule] = DEFAULT_RULES, static_labels: dict[str, str] = DEFAULT_STATIC) -> DataFrame:
    """(metric, labels map, ts, value) with relabelled label maps."""
    labels = relabelled(parse_labels(F.col("labels")), rules, static_labels)
    return samples.select("metric", labels.alias("labels"), F.col("ts").cast("timestamp").alias("ts"), "value")
