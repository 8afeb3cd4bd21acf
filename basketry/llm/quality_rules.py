"""Quality rules: a threshold table compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.common import table

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MARKS = "[!?~^_=+{}]"

# Common function words of languages in Latin letters: English, German, French,
# Spanish, Italian, Portuguese, Dutch, Polish, Czech, Swedish, Turkish, Indonesian.
STOP_WORDS = (
    "the of and to in a is that for it was on are as with be by this at from or an not "
    "der die das und ist in den von zu mit für auf ein eine nicht des dem im sich "
    "le la les de des du un une et est en que qui dans pour pas au sur avec "
    "el los las que y en un una por con para es no se del al lo su como más "
    "il di che è per non sono della "
    "o os do da em um uma não com "
    "het een van dat niet zijn voor "
    "i w na z nie się że jest "
    "a v se že je s na "
    "och att det som på är av "
    "ve bir bu da de için ile "
    "yang dan di ini itu dengan untuk"
)
# Letters and marks of all other scripts, for which there are no stop words.
OTHER_LETTERS = r"[\p{L}\p{M}&&[^\p{IsLatin}]]"


class Rule(NamedTuple):
    """A document passes when ``low <= metric <= high`` or the metric is NULL;
    texts of fewer than ``from_words`` words are exempt."""

    metric: str
    low: float
    high: float
    from_words: int = 0


RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", 0.0, 0.3),
    Rule("marks_per_word", 0.0, 1.0),
    Rule("stop_word_share", 0.01, 1.0, from_words=100),
    Rule("dup_line_share", 0.0, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it any number of times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, window: int) -> Column:
    """Number of words inside windows of ``window`` words that occur twice or
    more in the same text.  Windows are compared by a 64-bit hash."""
    def hashed(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(window)])

    def covered(positions: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            positions, start,
            lambda acc, p: F.struct((acc["n"] + p + window - F.greatest(p, acc["end"])).alias("n"),
                                    (p + window).alias("end")),
            lambda acc: acc["n"])

    def repeats(ordered: Column) -> Column:
        def place(item: Column, i: Column) -> Column:
            same = (F.coalesce(F.get(ordered, i - 1)["h"] == item["h"], F.lit(False))
                    | F.coalesce(F.get(ordered, i + 1)["h"] == item["h"], F.lit(False)))
            return F.when(same, item["i"])
        return covered(F.sort_array(F.array_compact(F.transform(ordered, place))))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(ordered, repeats))

    return F.when(F.size(words) < window, F.lit(0)).otherwise(
        _let(F.transform(F.sequence(F.lit(0), F.size(words) - window), hashed), count))


def _counts(text: Column) -> Column:
    """Counts over a whole text, as a struct."""
    stop = sorted({form for w in STOP_WORDS.split() for form in (w, w.capitalize())})

    def per_text(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.length(text) - F.length(F.regexp_replace(text, MARKS, ""))).cast("long").alias("n_marks"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words, 8).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stop))).cast("long").alias("n_stop_words"))

    parts = F.struct(
        F.array_remove(F.split(text, BLANK), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return _let(parts, per_text)


def verdict(text: Column, rules: tuple[Rule, ...] = RULES, min_words: int = 20,
            max_repeat_percent: int = 30) -> Column:
    """Judge a text by counts over all of it, in one expression.

    The struct holds the counts and ``base_failed``, which marks texts under
    ``min_words`` words or with more than ``max_repeat_percent`` percent of
    their words in repeated 8-word windows.  ``kept`` is true for the others
    if they pass every rule; ``failed_rules`` names the rules they break.
    Null and empty texts fail the base.  Texts mostly in other than Latin
    letters have no stop-word share, so that rule does not touch them.
    """
    text = F.coalesce(text, F.lit(""))

    def judged(m: Column) -> Column:
        words = F.greatest(m["n_words"], F.lit(1))
        # Letters are only counted in texts with few stop words.
        latin = (20 * m["n_stop_words"] > m["n_words"]) | (
            2 * (F.length(text) - F.length(F.regexp_replace(text, OTHER_LETTERS, ""))) <= m["word_chars"])
        metrics = {
            "mean_word_chars": m["word_chars"] / words,
            "symbols_per_word": m["n_symbols"] / words,
            "marks_per_word": m["n_marks"] / words,
            "stop_word_share": F.when(latin, m["n_stop_words"] / words),
            "dup_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        }
        failed = F.array_compact(F.array(*[
            F.when((m["n_words"] >= r.from_words) & ~metrics[r.metric].between(r.low, r.high), F.lit(r.metric))
            for r in rules]))
        base_failed = ((m["n_words"] < min_words)
                       | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"]))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*[m[n].alias(n) for n in names], base_failed.alias("base_failed"),
                        (~base_failed & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"))

    return _let(_counts(text), judged)


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict for documents (doc_id, text).  Repeated rows are
    judged alike; other columns are ignored."""
    return docs.select("doc_id", verdict(F.col("text"), rules).alias("verdict")).select("doc_id", "verdict.*")


def keep_passing(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs``, with all columns, that the rules keep."""
    return docs.where(verdict(F.col("text"), rules)["kept"])


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return apply_rules(table(spark, sf_dir, "documents"))
