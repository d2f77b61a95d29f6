"""Finding license notices in texts with ordered signature rules.

1. One pass over a text finds which keyword stems begin a word in it.  Most
   texts have none, and nothing more is done with them.
2. The stems choose the rules to try.  Their regular expressions run over the
   text's words and give the places of all matches.
3. A match that lies within one of the same or a higher priority is dropped, so
   that "GNU General Public License, version 3" doesn't also count as a GPL of
   unknown version.

Everything is done with Spark's own functions, within the row of a text, so
nothing is shuffled.
"""

from __future__ import annotations

import itertools
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import tables
from tidelog.llm.license_rules import RULES
from tidelog.operators.parse import evaluate_once

#: What divides words: every ASCII character but letters and digits.
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_START = r"(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])"
#: Priority of a caller's own phrases, above that of all rules.
PHRASE = 4
#: How sure a match of each priority makes that a text states a license.
CERTAINTY = {1: 0.3, 2: 0.7, 3: 0.9, PHRASE: 1.0}

RULE_TYPE = "array<struct<place: int, priority: int, label: string, gates: array<array<string>>, pattern: string>>"
SPANS = "array<struct<first: int, last: int>>"
MATCHES = "array<struct<first: int, less_last: int, place: int, last: int, priority: int, label: string>>"


def signature_rules(phrases: dict[str, str]) -> list[tuple[int, str, list[str], str]]:
    """``priority, label, stems, pattern`` of the phrases (phrase: label) and all rules, strongest first."""
    own = [(PHRASE, label, [max(phrase.split(), key=len)], phrase) for phrase, label in phrases.items()]
    for line in RULES.strip().splitlines():
        priority, label, stems, pattern = line.split(None, 3)
        own.append((int(priority), label, stems.split("+"), pattern))
    return sorted(own, key=lambda rule: -rule[0])


def stem_pattern(stems: set[str]) -> str:
    """Any of the stems at the start of a word, the longest that fits."""
    by_letter = itertools.groupby(sorted(stems), key=lambda stem: stem[0])
    return f"(?i){_WORD_START}(?:" + "|".join(
        first + "(?:" + "|".join(sorted((s[1:] for s in some), key=len, reverse=True)) + ")" for first, some in by_letter) + ")"


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def match_spans(words: Column, pattern: Column) -> Column:
    """The words that each match of ``pattern`` covers, counted from 0: ``first``, and ``last`` after its end.

    ``words`` has a blank before every word and one at the end; a match begins with a blank.
    """
    matches = F.regexp_extract_all(words, pattern, F.lit(0))
    pieces = F.arrays_zip(F.slice(F.split(words, pattern, -1), F.lit(1), F.size(matches)).alias("before"), matches.alias("match"))

    def add(done: Column, piece: Column) -> Column:
        first = done["at"] + _blanks(piece["before"])
        last = first + _blanks(piece["match"])
        return F.struct(last.alias("at"), F.concat(done["spans"], F.array(F.struct(first.alias("first"), last.alias("last")))).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(pieces, start, add, lambda done: done["spans"])


def outermost(matches: Column) -> Column:
    """The matches that don't lie within another of the same or a higher priority; of equal ones the first rule's stays."""
    def add(done: Column, match: Column) -> Column:
        # matches come by their start, longer ones first, so only earlier ones can hold this one
        held = F.array_max(F.slice(done["ends"], match["priority"], F.lit(PHRASE))) >= match["last"]
        ends = F.transform(done["ends"], lambda end, i: F.when(i + 1 == match["priority"], F.greatest(end, match["last"])).otherwise(end))
        return F.struct(ends.alias("ends"), F.when(held, done["kept"]).otherwise(F.concat(done["kept"], F.array(match))).alias("kept"))

    start = F.struct(F.array(*[F.lit(0)] * PHRASE).alias("ends"), F.array().cast(MATCHES).alias("kept"))
    return F.aggregate(F.array_sort(matches), start, add, lambda done: done["kept"])


def license_notices(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """License notices in every text.

    Takes ``doc_id`` and ``text`` and gives a row for each input row: ``doc_id,
    n_words, notices`` and ``score``, how sure it is that the text states a
    license (0 to 1).  A notice has a ``label``, its ``first`` word and the word
    after its ``last`` (counted from 0) and the ``priority`` of its rule, 1 to 3.
    Words are runs of letters and digits; every character beyond ASCII counts as
    a letter, and A-Z as a-z.

    ``phrases`` gives labels to phrases of the caller's own, written in lower case
    with single blanks.  They have priority 4, so no rule suppresses them.

    Null, empty and blank texts have no words and no notices.  Repeated rows get
    the same result.  An empty table gives an empty result.
    """
    rules = signature_rules(phrases or {})
    stems = {stem for _, _, needed, _ in rules for stem in needed}
    table = F.from_json(F.lit(json.dumps([
        {"place": place, "priority": priority, "label": label, "pattern": f"(?i) (?:{pattern})(?= )",
         "gates": [[s for s in stems if s.startswith(stem)] for stem in needed]}
        for place, (priority, label, needed, pattern) in enumerate(rules)])), RULE_TYPE)
    text = F.coalesce("text", F.lit(""))
    found = F.transform(F.regexp_extract_all(text, F.lit(stem_pattern(stems)), F.lit(0)), F.lower)
    docs = evaluate_once(docs.select("doc_id", text.alias("text")), n_words=F.regexp_count("text", F.lit(_WORDS)).cast("long"),
                         found=F.array_distinct(found))
    chosen = F.filter(table, lambda rule: F.forall(rule["gates"], lambda gate: F.arrays_overlap(gate, F.col("found"))))
    docs = evaluate_once(docs, rules=F.when(F.size("found") > 0, chosen).otherwise(F.array().cast(RULE_TYPE)))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace("text", _GAPS, " ")), F.lit(" "))
    docs = evaluate_once(docs, words=F.when(F.size("rules") > 0, words))
    matches = F.flatten(F.transform("rules", lambda rule: F.transform(
        match_spans(F.col("words"), rule["pattern"]), lambda span: F.struct(
            span["first"].alias("first"), (-span["last"]).alias("less_last"), rule["place"].alias("place"), span["last"].alias("last"),
            rule["priority"].alias("priority"), rule["label"].alias("label")))))
    docs = evaluate_once(docs, matches=outermost(matches))
    notices = F.transform("matches", lambda m: F.struct(m["label"].alias("label"), m["first"].alias("first"), m["last"].alias("last"),
                                                        m["priority"].alias("priority")))
    strongest = F.array_max(F.transform("matches", lambda m: m["priority"]))
    score = F.lit(0.0)
    for priority, certainty in CERTAINTY.items():
        score = F.when(strongest == priority, certainty).otherwise(score)
    return docs.select("doc_id", "n_words", notices.alias("notices"), score.alias("score"))


#: Phrases that name a license without doubt.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's licenses, with the places of the phrases in ``PHRASES`` apart."""
    found = license_notices(tables.documents(spark, folder, "doc_id", "text"), PHRASES)
    base = F.filter("notices", lambda notice: notice["priority"] == PHRASE)
    starts = F.transform(base, lambda notice: notice["first"].cast("long"))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda notice: notice["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
                        labels(F.col("notices")).alias("labels"), "score")
