"""Passages that repeat across documents, found by winnowing over line hashes.

Texts are cut into lines: at line breaks, and after sentences and clauses. From
every line a window takes in lines until it has ``least_words`` words, and to
every line another one reaches back as far. So windows cover each repeated run of
whole lines with that many words up to both its ends. The smallest line hash of a
window that begins at a line is its fingerprint. Only windows whose fingerprint repeats are
compared in full, and later occurrences are deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from hostalytics.llm.components import stored

#: Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese, with their marks.
UNSPACED = r"\u0e00-\u109f\u1780-\u17ff\u3000-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff00-\uff9f\U00020000-\U0003ffff"
#: Their sentence and clause marks. Thai and Lao have none and put a space there.
MARKS = r"、。！，．；？｡､།༎၊။។៕"
#: A line ends with a line break, or with a sentence or clause that a space follows, or with a mark of those scripts; ``CUT`` parts them.
CUT = "\0"
ENDS = re.compile(rf"(?<=\n)|(?<=[.!?,;\u0e00-\u0eff])(?=[^\S\r\n])|(?<=[{MARKS}])(?![{MARKS}\s])")
#: White space besides spaces and line breaks; texts without it and in other scripts are cut and counted faster.
SPACES = (CUT, "\t", "\v", "\f", "\r", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0")
OTHER = re.compile(rf"[{''.join(SPACES)}  -     {UNSPACED}]")
SIGN = re.compile(f"[{UNSPACED}]")


def _plain(text: str) -> bool:
    """Whether a text has only spaces and line breaks between its words, and no script that leaves them out."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return not OTHER.search(text)
    return not any(space in text for space in SPACES)


def _cut(text: str, plain: bool) -> list[str]:
    if not plain:
        parts = ENDS.split(text)
    else:
        text = text.replace("\n", "\n" + CUT)
        for sign in ".,!?;":
            text = text.replace(sign + " ", sign + CUT + " ")
        parts = text.split(CUT)
    return parts if parts[-1] else parts[:-1]


def lines(text: str) -> list[str]:
    """Lines of a text; joined they are the text."""
    return _cut(text, _plain(text))


def count_words(line: str) -> int:
    """Words between white space; in scripts without spaces every letter counts as one."""
    signs = () if line.isascii() else SIGN.findall(line)
    return len(SIGN.sub(" ", line).split()) + sum(map(str.isalnum, signs)) if signs else len(line.split())


def windows(text: str, least_words: int, parts: list[str] | None = None) -> Iterator[tuple[int, int, int, tuple[int, ...]]]:
    """(fingerprint, its line, first line, line hashes) of each window; windows with the same fingerprint line follow each other.

    Blank lines don't count, and white space around a line is ignored. Of equal hashes the last is the fingerprint.
    A window that reaches back from its last line holds the shortest one that begins at the same line. It follows
    that one and has its fingerprint, because it can repeat only where that one does.
    ``parts`` are the text's lines, if they are known already.
    """
    plain = _plain(text)
    rows = [line for line in map(str.strip, parts or _cut(text, plain)) if line]
    hashes = tuple(map(xxhash.xxh64_intdigest, rows))
    words = [line.count(" ") + 1 for line in rows] if plain and "  " not in text else list(map(count_words, rows))
    end = inside = 0
    place = mark_place = -1
    for first, own_words in enumerate(words):
        if place < first:  # the last fingerprint has left the window
            left = hashes[end - 1:first - 1 if first else None:-1] if end > first else ()
            place = end - 1 - left.index(min(left)) if left else first
        before = end
        while inside < least_words and end < len(rows):
            if hashes[end] <= hashes[place]:
                place = end
            inside += words[end]
            end += 1
        short = inside < least_words
        if first:  # lines that this window took in without being full are reached back from to the line before
            for longer in range(before + 1, end + short):
                yield hashes[mark_place] >> 1, mark_place, first - 1, hashes[first - 1:longer]
        if short:
            return
        mark_place = place
        yield hashes[place] >> 1, place, first, hashes[first:end]
        inside -= own_words


def _marks(least_words: int):
    """The fingerprints of each text, one for each place."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (place for text in batch["text"] for place, _ in groupby(windows(text, least_words), itemgetter(0, 1)))
            yield pd.DataFrame({"mark": [low for low, _ in found]}, dtype="int64")

    return find


def _anchors(least_words: int):
    """One row per fingerprint and place, with the number of the first window that it stands for and hashes of all of them."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, docs, numbers, starts, hashes = [], [], [], [], []
            for doc, text in enumerate(batch.column("text").to_pylist()):
                before = None
                for number, (low, place, _, own) in enumerate(windows(text, least_words)):
                    if place != before:
                        marks.append(low)
                        docs.append(doc)
                        numbers.append(number)
                        starts.append(len(hashes))
                        before = place
                    hashes.append(hash(own))  # of integers, so all workers agree
            found = batch.select(["id", "text_key"]).take(pa.array(docs, pa.int64()))
            lists = pa.ListArray.from_arrays(pa.array([*starts, len(hashes)], pa.int32()), pa.array(hashes, pa.int64()))
            columns = {"mark": pa.array(marks, pa.int64()), "id": found.column("id"), "text_key": found.column("text_key"), "number": pa.array(numbers, pa.int32()), "windows": lists}
            yield pa.RecordBatch.from_pydict(columns)

    return find


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 20) -> DataFrame:
    """What each document needs to know of the others: ``id``, ``text_key`` (the text's hash), ``marked`` and ``first``.

    ``marked`` holds the number of the first window of each of its fingerprints that occurs more than once in the corpus,
    and ``first`` the windows under those fingerprints that no earlier place holds. All other windows under them repeat.
    Documents without such other windows are left out.

    The order is that of ids, then text hashes, then windows; null ids come first. Rows
    with the same id and text are one document. Windows are equal if their fingerprints and
    the hashes of all their lines are, and the earliest is a grouped minimum, so a passage that a third of
    all documents share needs neither pairs nor a join on it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = StructType([StructField("mark", LongType()), rows.schema["id"], rows.schema["text_key"],
                        StructField("number", IntegerType()), StructField("windows", ArrayType(LongType()))])
    anchors = rows.mapInArrow(_anchors(least_words), found)
    again = rows.select("text").mapInPandas(_marks(least_words), "mark long").groupBy("mark").count().where("count > 1").select("mark")
    # By the second key both sides are shuffled for this join alone; Spark can then split the partition of a very common line.
    half = F.pmod("mark", F.lit(2)).alias("half")
    # Windows are listed one a row only after they are stored; that keeps the table small.
    kept = stored(anchors.select("*", half).join(again.select("*", half), ["mark", "half"], "left_semi").drop("half"), "repeated_lines")
    places = kept.select("mark", "id", "text_key", "number", F.posexplode("windows").alias("next", "lines"))
    place = F.struct("id", "text_key", (F.col("number") + F.col("next")).alias("first"))
    first = places.groupBy("mark", "lines").agg(F.min(place).alias("place")).select("place.*")
    marked = kept.select("id", "text_key", F.col("number").alias("marked"), F.size("windows").alias("held"))
    both = marked.unionByName(first, allowMissingColumns=True)
    known = both.groupBy("id", "text_key").agg(F.collect_set("marked").alias("marked"), F.collect_set("first").alias("first"), F.sum("held").alias("held"))
    return known.where(F.col("held") > F.size("first")).drop("held")


def without_lines(text: Column, marked: Column, first: Column, least_words: int) -> Column:
    """(text, n_lines, n_removed) after the repeated windows are deleted; see ``repeated_runs`` for the two lists."""
    @F.pandas_udf("text string, n_lines int, n_removed int")
    def drop(texts: pd.Series, marked: pd.Series, first: pd.Series) -> pd.DataFrame:
        out = []
        for text, own_marked, own_first in zip(texts, marked, first):
            parts = lines(text)
            full = [i for i, line in enumerate(parts) if line.strip()]
            gone = set()
            if own_marked is not None and len(own_marked):
                common, stay = set(own_marked), set(own_first)
                for _, same_mark in groupby(enumerate(windows(text, least_words, parts)), lambda found: found[1][1]):
                    group = list(same_mark)
                    if group[0][0] in common:
                        gone.update(full[j] for number, (_, _, i, own) in group if number not in stay for j in range(i, i + len(own)))
            out.append(("".join(line for i, line in enumerate(parts) if i not in gone), len(full), len(gone)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_removed"])

    return drop(text, marked, first)


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 20) -> DataFrame:
    """All documents as ``doc`` (the whole row) with ``clean`` (text, n_lines, n_removed): later repeats of a passage are deleted.

    The first occurrence of each passage stays, in a document that repeats itself too.
    Null texts count as empty. Ids can have any type that Spark orders.
    """
    found = repeated_runs(docs, id_col, text_col, least_words)
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.coalesce(F.col(f"doc.{text_col}"), F.lit(""))
    rows = rows.select("doc", F.col(f"doc.{id_col}").alias("own_id"), F.xxhash64(text).alias("own_key"))
    joined = rows.join(found, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key")), "left")
    return joined.select("doc", without_lines(text, F.col("marked"), F.col("first"), least_words).alias("clean"))
