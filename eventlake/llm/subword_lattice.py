"""SentencePiece encoding and decoding of a corpus.

Frequent words are encoded relationally: their substrings of bounded length are
exploded and joined to the piece table, the matching pieces form each word's
lattice, and a fold over the lattice finds the segmentation.  The models read
here are byte-pair models, whose segmentation is the order of merges rather than
a best path, so the fold applies merges: at each step the best-ranked piece
that spans two neighbouring symbols, the leftmost on ties.  Texts then look up
their words; rare and very long words are merged on the spot.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import slices
from .tables import with_columns

SPACE = "▁"
_UNIT = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
_UNITS = re.compile(_UNIT)

#: Words whose lattice Spark folds hold their symbol borders in one bigint.
FOLD_CHARS = 60

#: Tasks that share the folds; the words are few bytes but much work.
FOLD_TASKS = 64


def load_pieces(model_path: str) -> list[tuple[str, int, int]]:
    """``(piece, rank, id)`` of every ordinary piece; bytes have rank -1."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    rows = []
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            rows.append((model.id_to_piece(i), -1, i))
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            rows.append((model.id_to_piece(i), int(-model.get_score(i)), i))
    return rows


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), at.cast("int"))


def word_lattices(words: DataFrame, pieces: DataFrame, max_chars: int) -> DataFrame:
    """``(word, edges)``: all pieces found in each word, best rank first, as structs of
    rank, start, end, id and the bits of their borders.  Words have up to ``FOLD_CHARS`` characters."""
    starts = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at"))
    spans = starts.select("word", "at", F.explode(F.sequence(F.lit(1), F.least(F.lit(max_chars), F.length("word") - F.col("at") + 1))).alias("size"))
    spans = spans.select("word", "at", "size", F.substring(F.col("word"), F.col("at"), F.col("size")).alias("piece"))
    start, end = F.col("at") - 1, F.col("at") - 1 + F.col("size")
    # Bits of the piece's two borders, and of the borders within it.
    inner = (_bit(end) - 1).bitwiseAND(F.bitwise_not(_bit(start + 1) - 1))
    edge = F.struct("rank", start.alias("start"), end.alias("end"), "id", _bit(start).bitwiseOR(_bit(end)).alias("ends"), inner.alias("inner"))
    found = spans.join(F.broadcast(pieces), "piece").groupBy("word").agg(F.array_sort(F.collect_list(edge)).alias("edges"))
    return words.select("word").join(found, "word", "left").withColumn("edges", F.coalesce("edges", F.array().cast(found.schema["edges"].dataType)))


def fold_merges(word: Column, edges: Column, first_byte: int) -> Column:
    """Ids of a word of up to ``FOLD_CHARS`` characters.

    The state is the set of symbol borders.  A character without a piece of its own
    becomes its UTF-8 bytes, whose ids start at ``first_byte``."""
    size = F.length(word)

    longer = F.filter(edges, lambda e: e["end"] - e["start"] > 1)

    def merges(longer: Column) -> Column:
        def fits(borders: Column, edge: Column) -> Column:
            return (borders.bitwiseAND(edge["ends"]) == edge["ends"]) & (F.bit_count(borders.bitwiseAND(edge["inner"])) == 1)

        def merge(borders: Column, _: Column) -> Column:
            best = F.slice(F.filter(longer, lambda e: fits(borders, e)), 1, 1)
            return F.aggregate(best, borders, lambda b, e: b.bitwiseAND(F.bitwise_not(e["inner"])))

        return F.aggregate(F.sequence(F.lit(1), size), _bit(size + 1) - 1, merge)

    borders = F.transform(F.array(longer), merges)[0]
    at = F.transform(F.array(borders), lambda b: F.filter(F.sequence(F.lit(0), size), lambda i: b.bitwiseAND(_bit(i)) != 0))[0]

    def piece(start: Column, end: Column) -> Column:
        known = F.transform(F.filter(edges, lambda e: (e["start"] == start) & (e["end"] == end)), lambda e: e["id"])
        code = F.hex(F.encode(F.substring(word, start + 1, end - start), "UTF-8"))
        raw = F.transform(F.sequence(F.lit(0), (F.length(code) / 2).cast("int") - 1), lambda k: F.conv(F.substring(code, k * 2 + 1, F.lit(2)), 16, 10).cast("int") + first_byte)
        return F.transform(F.array(known), lambda ids: F.when(F.size(ids) == 0, raw).otherwise(ids))[0]

    return F.transform(F.array(at), lambda a: F.flatten(F.transform(F.slice(a, 1, F.size(a) - 1), lambda start, i: piece(start, F.get(a, i + 1)))))[0]


def merge_word(word: str, ranks: dict[str, tuple[int, int]], first_byte: int) -> list[int]:
    """The same segmentation of one word, of any length."""
    symbols = _merge_short(word, ranks) if len(word) <= FOLD_CHARS else _merge_long(word, ranks)
    out: list[int] = []
    for symbol in symbols:
        out += [ranks[symbol][1]] if symbol in ranks else [first_byte + b for b in symbol.encode()]
    return out


def _merge_short(word: str, ranks: dict[str, tuple[int, int]]) -> list[str]:
    symbols, none = list(word), (1 << 60, 0)
    offers = [ranks.get(a + b, none) for a, b in zip(symbols, symbols[1:])]
    while offers and (best := min(offers)) is not none:
        at = offers.index(best)
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        del offers[at]
        if at:
            offers[at - 1] = ranks.get(symbols[at - 1] + symbols[at], none)
        if at < len(offers):
            offers[at] = ranks.get(symbols[at] + symbols[at + 1], none)
    return symbols


def _merge_long(word: str, ranks: dict[str, tuple[int, int]]) -> list[str]:
    """With a queue of merges, so that the work stays near the word's length."""
    symbols: list[str | None] = list(word)
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    queue: list[tuple[int, int, str]] = []

    def offer(left: int) -> None:
        right = after[left] if left >= 0 else len(symbols)
        if right < len(symbols) and (joined := symbols[left] + symbols[right]) in ranks:
            heapq.heappush(queue, (ranks[joined][0], left, joined))

    for i in range(len(word) - 1):
        offer(i)
    while queue:
        _, left, joined = heapq.heappop(queue)
        if symbols[left] is None or (right := after[left]) >= len(symbols) or symbols[left] + symbols[right] != joined:
            continue
        symbols[left], symbols[right] = joined, None
        after[left] = after[right]
        if after[left] < len(symbols):
            before[after[left]] = left
        offer(before[left])
        offer(left)
    return [symbol for symbol in symbols if symbol is not None]


@lru_cache(maxsize=1)
def _pieces_of(model_path: str) -> tuple[tuple[str, int, int], ...]:
    return tuple(load_pieces(model_path))


def _piece_table(spark: SparkSession, rows: tuple[tuple[str, int, int], ...]) -> DataFrame:
    return spark.createDataFrame([r for r in rows if r[1] >= 0], "piece string, rank int, id int")


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", frequent_words: int = 200_000) -> DataFrame:
    """``(id, ids, lossless)`` with the piece ids of every whole text, as the model's own
    library gives them; for byte-pair models with byte fallback, identity
    normalisation and a space put first.

    The lattice covers the ``frequent_words`` most frequent words, a fixed bound
    on what is broadcast.  ``lossless`` says whether the ids decode to the text (U+2581
    counts as a space).  NULL counts as empty; an empty text has no ids."""
    spark, rows = docs.sparkSession, _pieces_of(model_path)
    first_byte = min(i for _, rank, i in rows if rank < 0)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spaced = F.when(F.col("text") != "", F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)))
    words = texts.select(F.explode(F.regexp_extract_all(spaced, F.lit(_UNIT), F.lit(0))).alias("word")).where(F.length("word") <= FOLD_CHARS)
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(frequent_words).select("word")
    longest = max(len(p) for p, rank, _ in rows if rank >= 0)
    lattices = word_lattices(common.repartition(FOLD_TASKS, "word"), _piece_table(spark, rows), longest)
    known = lattices.select("word", fold_merges(F.col("word"), F.col("edges"), first_byte).alias("ids")).toArrow()
    table = spark.sparkContext.broadcast((known, {p: (rank, i) for p, rank, i in rows if rank >= 0}, spellings(model_path)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks, spelled = table.value
        spelled = pa.array(spelled, pa.binary())
        ids = dict(zip(known.column("word").to_pylist(), known.column("ids").to_pylist()))
        for whole in batches:
            for batch in slices(whole):
                values, ends = [], [0]
                for text in batch.column("text").to_pylist():
                    for unit in _UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else ():
                        values.extend(ids.get(unit) or merge_word(unit, ranks, first_byte))
                    ends.append(len(values))
                lists = pa.ListArray.from_arrays(pa.array(np.array(ends, np.int32)), pa.array(np.array(values, np.int32)))
                same = [a == b.replace(SPACE, " ") for a, b in zip(spell(lists, spelled).to_pylist(), batch.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(same, pa.bool_())], names=["id", "ids", "lossless"])

    return texts.mapInArrow(encode, f"id {dict(texts.dtypes)['id']}, ids array<int>, lossless boolean")


def spell(ids: pa.ListArray, spelled: pa.BinaryArray) -> pa.StringArray:
    """The text of each list of ids, without the space that encoding puts first."""
    ends = ids.offsets.to_numpy()
    taken = spelled.take(ids.flatten())
    data = taken.buffers()[2].to_pybytes() if len(taken) else b""
    at = np.frombuffer(taken.buffers()[1], np.int32)[ends - ends[0]] if len(taken) else np.zeros(len(ends), np.int32)
    texts = [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(at[:-1], at[1:])]
    return pa.array([None if gone else text for text, gone in zip(texts, ids.is_null().to_pylist())], pa.string())


def spellings(model_path: str) -> list[bytes]:
    """UTF-8 bytes of every id; control pieces have none."""
    rows = _pieces_of(model_path)
    known = {i: bytes([int(p[3:5], 16)]) if rank < 0 else p.replace(SPACE, " ").encode() for p, rank, i in rows}
    return [known.get(i, b"") for i in range(max(known) + 1)]


def decode_ids(encoded: DataFrame, model_path: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the text that the ids spell; the space put first by encoding goes.

    Bytes that are no valid UTF-8 give U+FFFD; ids of control pieces give nothing,
    NULL ids NULL.  Text that held U+2581 comes back with spaces there."""
    table = encoded.sparkSession.sparkContext.broadcast(spellings(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = pa.array(table.value, pa.binary())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, spell(batch.column(ids_col), spelled)], names=[*batch.schema.names, out_col])

    return encoded.mapInArrow(decode, with_columns(encoded, {out_col: "string"}))
