"""Finding benchmark items in documents, small changes included.

An item of n words may differ from its copy by a share of its words. Cut into
one piece more than that number of errors, at least one piece must occur
unchanged: that is where an Aho-Corasick automaton over all pieces looks.
Around each hit, Myers' bit-parallel algorithm computes the edit distance in
words between the item and the best matching part of the document.

Words are runs of letters and digits in lower case, so punctuation, case and
line breaks do not hide a copy. In scripts that put no spaces between words,
every character counts as a word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.tables import load_text_table

# Changed, missing or added words that a copy may have, as a share of the item.
ERROR_SHARE = 0.2
# Shorter items, slightly changed, cannot be told from ordinary text: unless the
# caller says otherwise, they are searched for as they are.
EXACT_BELOW = 8
# Bytes of items that one automaton holds, in about 60 times that much memory;
# more are searched in several blocks.
BLOCK_BYTES = 4 << 20
_OTHER = re.compile(r"[\W_]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff"
                       "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
                       "\U00020000-\U0003ffff]")


def plain_words(text: str | None) -> str:
    """Lower-case words with a space before, between and after them."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    return f" {_OTHER.sub(' ', text).strip()} "


def best_match(item: list[str], words: list[str]) -> tuple[int, int]:
    """Smallest edit distance between `item` and any part of `words`, and the
    index after that part's last word (Myers 1999, in Hyyrö's form)."""
    n = len(item)
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, top = (1 << n) - 1, 1 << n - 1
    plus, minus, score = full, 0, n
    best, end = n, 0
    for j, word in enumerate(words):
        eq = places.get(word, 0)
        diagonal = (((eq & plus) + plus) ^ plus) | eq | minus
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(diagonal | up) & full
        minus = up & diagonal
        if score < best:
            best, end = score, j + 1
    return best, end


class ItemSearch:
    """Searches texts for a block of items."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, exact_below: int):
        self.items = [(item_id, plain_words(text).split()) for item_id, text in items]
        self.errors = [int(len(words) * error_share) if len(words) >= exact_below else 0
                       for _, words in self.items]
        pieces = defaultdict(list)
        for i, (_, words) in enumerate(self.items):
            cuts = [len(words) * k // (self.errors[i] + 1) for k in range(self.errors[i] + 2)]
            if words:
                for a, b in zip(cuts, cuts[1:]):
                    pieces[f" {' '.join(words[a:b])} "].append((i, b))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, owners)
        self.pieces.make_automaton()

    def search(self, text: str | None) -> dict[int, tuple[int, int]]:
        """item_id -> (distance, index after the last word) of items found."""
        plain = plain_words(text)
        if not self.pieces or len(plain) < 3:
            return {}
        found: dict[int, tuple[int, int]] = {}
        words, at, seen = None, 0, 0
        tried = set()
        for stop, owners in self.pieces.iter(plain):
            words = words if words is not None else plain.split()
            at += plain.count(" ", seen, stop)  # words that end before or at the hit
            seen = stop
            for i, piece_end in owners:
                item_id, item = self.items[i]
                slack = self.errors[i]
                start = max(0, at - piece_end - slack)
                if (i, start) in tried or found.get(item_id, (1,))[0] == 0:
                    continue
                tried.add((i, start))
                distance, end = best_match(item, words[start:at - piece_end + len(item) + slack])
                if distance <= slack and (distance, start + end) < found.get(item_id, (slack + 1,)):
                    found[item_id] = (distance, start + end)
        return found


def _blocks(items: DataFrame) -> Iterator[Broadcast]:
    """The different items (item_id, text) in blocks of about BLOCK_BYTES."""
    known = items.select("item_id", "text").filter("text is not null").distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    for b in range(blocks):
        rows = known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        yield items.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])


def find_items(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE,
               exact_below: int = EXACT_BELOW) -> DataFrame:
    """Matches of `items` (item_id, text) in `docs` (doc_id, text).

    Returns one row per document and item found: doc_id, item_id, distance in
    words and end_word, the number of words up to the match's end. A copy may
    differ by `error_share` of the item's words; items of fewer than
    `exact_below` words match unchanged copies only (0: no such items). Null and
    empty texts on either side match nothing; repeated documents are reported
    each, repeated items once. Items are read in blocks of bounded size, and
    each block is searched for in all documents.
    """
    schema = "doc_id long, item_id long, distance int, end_word int"
    source = docs.select("doc_id", "text")
    result = None
    for block in _blocks(items):
        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(block.value, error_share, exact_below)
            for batch in batches:
                hits = [(doc_id, item_id, *hit) for doc_id, text in zip(
                            batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                        for item_id, hit in search.search(text).items()]
                if hits:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*hits), (
                            pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                        names=["doc_id", "item_id", "distance", "end_word"])

        found = source.mapInArrow(run, schema)
        result = found if result is None else result.unionByName(found)
    return result


def without_items(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE,
                  exact_below: int = EXACT_BELOW) -> DataFrame:
    """The rows of `docs`, all columns, whose text holds none of `items`. Each
    row is judged by its own text, so its id may be missing or repeated."""
    for block in _blocks(items):
        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(block.value, error_share, exact_below)
            for batch in batches:
                clean = [not search.search(text) for text in batch.column("text").to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per item found."""
    return find_items(load_text_table(spark, tables), load_text_table(spark, tables, "benchmark"))
