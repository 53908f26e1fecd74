"""Personal data in texts: by form, and by the phrases that introduce it.

E-mail, IP, card and phone numbers are found by their form. They are the seeds of a bootstrap:
the labels ("Member no:") and words ("passport is") in front of them become patterns. A pattern scores by the share of
its instances that are known, an instance by its best pattern, and so on in turn. Patterns that
end with a high score reveal identifiers whose form nobody had described.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportframe.llm.spans import SPAN, counted, kept, listed, matches, with_found
from sportframe.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
#: A match starts where a run of its characters starts, or where the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A label with its sign, or two words, and then a value with a digit in it. After words alone
#: a value has five characters or more: shorter ones are mostly counts, days and hours.
CUE = r"[\p{L}_]{2,}+(?:\x20[\p{L}]{1,12})?\x20?[:#]|[\p{L}_]++\x20[\p{L}_]++(?=\x20[^\x20\x09-\x0D]{5})"
VALUE = r"[A-Za-z0-9+(][A-Za-z0-9@.+()_-]*[0-9][A-Za-z0-9@.+()_-]*(?<![@.+(_-])"
INTRODUCED = rf"(?<![\p{{L}}_])({CUE})\x20?{VALUE}"
ROUNDS, CONFIDENT, SUPPORT = 3, 0.6, 5


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    back = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def known_spans(text: Column) -> Column:
    """E-mail, IP, card and phone spans of a text."""

    def byte(x: Column) -> Column:
        return (F.length(F.ltrim(x, F.lit("0"))) <= 3) & (F.right(x, F.lit(3)).cast("int") <= 255)

    return F.concat(
        kept(matches(text, EMAIL, 0, text.contains("@")), KINDS[0], 0),
        kept(
            matches(text, IP),
            KINDS[1],
            1,
            lambda m: F.forall(F.split(m["hit"], r"\."), byte),
        ),
        kept(matches(text, CARD), KINDS[2], 2, lambda m: F.length(_digits(m["hit"])).between(13, 19) & luhn(_digits(m["hit"]))),
        kept(matches(text, PHONE, 0, text.contains("+")), KINDS[3], 3, lambda m: F.length(_digits(m["hit"])).between(9, 15)),
    )


def score_patterns(graph: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern, score, support`` from a graph of ``pattern, instance, known``.

    A pattern's score is the mean over its distinct instances, an unknown instance's score the
    best of its patterns in the round before, halved since it is a guess.
    """
    graph = graph.groupBy("pattern", "instance").agg(F.max(F.col("known").cast("double")).alias("known"))
    belief = graph.withColumn("belief", F.col("known"))
    for _ in range(rounds - 1):
        scores = belief.groupBy("pattern").agg(F.avg("belief").alias("score"))
        best = graph.join(scores, "pattern").groupBy("instance").agg((F.max("score") / 2).alias("guess"))
        belief = cut_lineage(graph.join(best, "instance").withColumn("belief", F.greatest("known", "guess")).drop("guess"), "patterns")
    return belief.groupBy("pattern").agg(F.avg("belief").alias("score"), F.sum("known").alias("support"))


def _introduced(rows: DataFrame) -> DataFrame:
    """``key, start, end, pattern, instance, known`` of each introduced value of each text.

    It is known if it overlaps a span found by form: one that starts no later and ends after
    its start, or one that starts within it.
    """
    values = rows.select("_key", F.explode("_found").alias("m")).select(
        "_key", F.lower(F.rtrim("m.part")).alias("pattern"), F.ltrim(F.expr("substring(m.hit, length(m.part) + 1)")).alias("instance"), F.col("m.end").alias("end")
    )
    values = values.select(F.col("_key").alias("key"), (F.col("end") - F.length("instance")).alias("start"), "end", "pattern", "instance")
    none = F.lit(None).cast("string")
    forms = rows.select(F.col("_key").alias("key"), F.explode("base").alias("s")).select("key", "s.start", "s.end", none.alias("pattern"), none.alias("instance"))
    form, text = F.col("pattern").isNull(), Window.partitionBy("key")
    before = F.max(F.when(form, F.col("end"))).over(text.orderBy("start")) > F.col("start")
    inside = F.min(F.when(form, F.col("start"))).over(text.orderBy(F.desc("start"))) < F.col("end")
    known = F.coalesce(before, F.lit(False)) | F.coalesce(inside, F.lit(False))
    return values.union(forms).distinct().withColumn("known", known).where(~form)


def find_personal_data(docs: DataFrame, confident: float = CONFIDENT, support: int = SUPPORT) -> DataFrame:
    """``base`` and ``spans`` for each row of ``docs``, from its whole ``text``; the text goes.

    ``base`` holds what is found by form; ``spans`` adds ``contextual`` ones, introduced by a
    pattern that scores ``confident`` or more and has introduced ``support`` different known
    ones. Null and empty texts have none; repeated rows each get their own; other columns
    stay, and columns called base or spans are replaced.
    """
    keep = [c for c in docs.columns if c not in ("text", "base", "spans")]
    text = F.col("_text")
    digits = text.rlike("[0-9]")
    found = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text")).select(
        *keep, known_spans(text).alias("base"), matches(text, INTRODUCED, 1, digits).alias("_found"), F.when(digits, F.sha2(text, 256)).alias("_key")
    )
    rows = cut_lineage(found.withColumn("_key", F.when(F.size("_found") > 0, F.col("_key"))), "personal-data")
    graph = cut_lineage(_introduced(rows.where("_key is not null")), "patterns")
    good = score_patterns(graph).where((F.col("score") >= confident) & (F.col("support") >= support)).select("pattern")
    new = F.struct(F.col("start"), F.lit(len(KINDS)).alias("rank"), F.col("end"), F.lit("contextual").alias("kind")).cast(SPAN)
    unseen = graph.where("not known").join(good, "pattern").select("key", new.alias("span"))
    rows = with_found(rows.withColumn("spans", F.col("base")), unseen, "_key", "spans")
    return rows.select(*keep, "base", "spans")


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the base spans and the list of all spans, by kind and start."""

    def ordered(name: str) -> Column:
        turned = F.transform(name, lambda s: F.struct(s["rank"], s["start"], s["end"], s["kind"]))
        return listed(F.array_sort(turned))

    count = [counted("base", k) for k in KINDS]
    keep = [c for c in found.columns if c not in ("base", "spans")]
    return found.select(*keep, *count, F.sha2(ordered("base"), 256).alias("base_sha256"), ordered("spans").alias("spans"))
