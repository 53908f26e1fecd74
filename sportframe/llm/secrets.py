"""Secrets in texts: credentials by their form, and multipart credentials by their company.

An account name, a random-looking string or a service address says little alone. They are
reported when all three stand close together: their intervals are joined within a scope. An
access key names its account and service, so beside one a random-looking string is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportframe.llm.spans import counted, kept, listed, matches, with_found
from sportframe.session import cut_lineage

KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
#: Parts of a multipart credential, each too weak to report alone.
WEAK = {
    "identifier": r"""(?i)(?<![a-z])(?:client_?id|account|user(?:name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+""",
    "value": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,40}+[0-9])(?=[0-9a-z+/_=-]{0,40}+[A-Z])(?=[0-9A-Z+/_=-]{0,40}+[a-z])[A-Za-z0-9+/_=-]{16,}+",
    "endpoint": r"(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9.-]++(?::[0-9]++)?",
}
SCOPE = 300


def link_parts(parts: DataFrame, scope: int) -> DataFrame:
    """``key, span`` of weak parts that stand within ``scope`` of parts that complete them.

    ``parts`` has ``key, span``. Each part looks for others in its own and the neighbouring
    stretches of ``scope`` code points, so a text's parts are never all compared with each other.
    """
    at = F.floor(F.col("span.start") / scope)
    first = F.min("span.start").alias("first"), F.max("span.start").alias("last")
    places = parts.groupBy("key", at.alias("place"), F.col("span.kind").alias("near")).agg(*first)
    asking = parts.where(F.col("span.kind") != "access").withColumn("place", F.explode(F.array(at - 1, at, at + 1)))
    close = (F.col("first") - F.col("span.start")).between(-scope, scope) | (F.col("last") - F.col("span.start")).between(-scope, scope)
    within = close | ((F.col("first") <= F.col("span.start")) & (F.col("last") >= F.col("span.start")))
    joined = asking.join(places, ["key", "place"]).where(within & (F.col("near") != F.col("span.kind")))
    near = joined.groupBy("key", "span").agg(F.collect_set("near").alias("near"))
    beside_access = (F.col("span.kind") == "value") & F.array_contains("near", "access")
    return near.where(beside_access | (F.size(F.array_remove("near", "access")) == len(WEAK) - 1)).select("key", "span")


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``base`` and ``spans`` for each row of ``docs``, from its whole ``text``; the text goes.

    ``base`` holds assigned, access-key and hexadecimal secrets by start and kind; ``spans`` adds
    the parts of multipart credentials. Null and empty texts have none; repeated rows each get
    their own; other columns stay, and columns called base or spans are replaced.
    """
    keep = [c for c in docs.columns if c not in ("text", "base", "spans")]
    text = F.col("_text")
    lower = F.lower(text)
    assigned = F.lit(False)
    for word in ("password", "passwd", "secret", "token", "api_key", "apikey"):
        assigned = assigned | lower.contains(word)
    weak = text.contains("AKIA") | (text.contains("://") & lower.rlike(WEAK["identifier"]))
    found = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text")).select(
        *keep,
        matches(text, ASSIGN, 2, assigned).alias("_assign"),
        matches(text, ACCESS, 0, text.contains("AKIA")).alias("_access"),
        matches(text, HEX).alias("_hex"),
        F.when(weak, F.sha2(text, 256)).alias("_key"),
        *(matches(text, p, 0, weak).alias(f"_{k}") for k, p in WEAK.items()),
    )
    base = F.concat(
        kept(F.col("_assign"), "assign", 0, lambda m: F.length(m["part"]) >= 8), kept(F.col("_access"), "access", 1), kept(F.col("_hex"), "hex", 2)
    )
    parts = F.concat(kept(F.col("_access"), "access", 1), *(kept(F.col(f"_{k}"), k, i + len(KINDS)) for i, k in enumerate(WEAK)))
    rows = cut_lineage(found.select(*keep, F.array_sort(base).alias("base"), "_key", parts.alias("_parts")), "secrets")
    linked = link_parts(rows.where("_key is not null").select(F.col("_key").alias("key"), F.explode("_parts").alias("span")).distinct(), scope)
    rows = rows.withColumn("spans", F.col("base"))
    return with_found(rows, linked, "_key", "spans").withColumn("spans", F.array_sort("spans")).select(*keep, "base", "spans")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the base spans and the list of all spans."""
    count = [counted("base", k) for k in KINDS]
    keep = [c for c in found.columns if c not in ("base", "spans")]
    return found.select(*keep, *count, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
