"""Fuzzy matching of words within edit distance 1, using an equi-join instead of comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from fleetledger.operators.frames import summarize

# A word and an entry are one edit apart if and only if they share one of these blocking keys (never more than one):
#   (position > 0, text)  deleting the character at that position from both yields the text: a substitution
#   (_WORD_LONGER, text)  the entry equals the text, and deleting one character from the word yields it
#   (_ENTRY_LONGER, text) the word equals the text, and deleting one character from the entry yields it
_EQUAL, _WORD_LONGER, _ENTRY_LONGER = 0, -1, -2


def _with_blocking_keys(df: DataFrame, longer_tag: int, shorter_tag: int) -> DataFrame:
    deletions = "transform(array_repeat(0, length(word)), (_, i) -> concat(left(word, i), substr(word, i + 2)))"
    keys = f"""concat(
        transform(array({_EQUAL}, {shorter_tag}), edit -> struct(edit AS edit, word AS text)),
        transform(array_distinct(_dropped), text -> struct({longer_tag} AS edit, text AS text)),
        transform(_dropped, (text, i) -> struct(i + 1 AS edit, text AS text)))"""
    return df.selectExpr("*", f"{deletions} AS _dropped").selectExpr(
        *df.columns, f"inline({keys})"
    )


def find_closest_matches(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match each ``word`` to the closest dictionary ``word`` within one insertion, deletion or substitution.

    Returns each matched word, its minimum ``distance`` (0 or 1), the number of dictionary rows at that distance as
    ``candidates`` and their minimum ``entry``. The dictionary is aggregated per blocking key before the join, so a
    word joins to one row per key regardless of how many entries are similar.
    """
    max_length = dictionary.agg(F.max(length("word"))).scalar()
    eligible_words = (
        words.select("word").filter(length("word") <= max_length + 1).distinct()
    )
    entries = _with_blocking_keys(dictionary, _ENTRY_LONGER, _WORD_LONGER)
    per_key = summarize(
        entries, ["edit", "text"], candidates="count(*)", entry="min(entry)"
    )
    matches = _with_blocking_keys(eligible_words, _WORD_LONGER, _ENTRY_LONGER).join(
        per_key, ["edit", "text"]
    )
    distance = expr(f"IF(edit = {_EQUAL}, 0, 1) AS distance")
    per_distance = summarize(
        matches, ["word", distance], candidates="sum(candidates)", entry="min(entry)"
    )
    return summarize(
        per_distance, ["word"], best="min(struct(distance, candidates, entry))"
    ).select("word", "best.*")
