"""Tell which languages a text is written in, word by word.

A word is a run of letters of one script. Its script narrows its candidates to the languages that
use the script. Each candidate scores the word by its three-byte groups. A Viterbi pass over the
words then picks the best labelling, where each change of language costs a penalty, so single odd
words do not break a span.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

from basketlake.llm.stored import with_columns
from basketlake.llm.textops import LOWER, Slice, byte_slices

FEATURES = 1 << 16
#: The texts of a slice go through the Viterbi pass together; each step costs the same for all. The
#: pass takes about 60 times this memory.
SLICE_BYTES = 1 << 19
UNKNOWN = "und"

#: First code points of script ranges; a range ends where the next one begins. Letters in ranges
#: called "other" are of rare scripts or look like those of several.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0900: "devanagari", 0x0980: "indic", 0x0E00: "thai", 0x0E80: "asian",
    0x10A0: "georgian", 0x1100: "hangul", 0x1200: "african", 0x1E00: "latin", 0x1F00: "greek",
    0x2000: "other", 0x3005: "han", 0x3008: "other", 0x3040: "kana", 0x3100: "asian", 0x31F0: "kana",
    0x3200: "asian", 0x3400: "han", 0xA000: "asian", 0xAC00: "hangul", 0xF900: "han",
    0xFB00: "latin", 0xFB13: "armenian", 0xFB1D: "hebrew", 0xFB50: "arabic", 0xFE00: "other",
    0xFE70: "arabic", 0xFF00: "latin", 0xFF66: "kana", 0xFFA0: "hangul", 0xFFE0: "other",
    0x20000: "han", 0x40000: "other",
}
_SCRIPTS = sorted(set(SCRIPT_STARTS.values()))

#: What a character is to a word: 0 for a sign, 1 + its script for a letter, or part of the letter
#: before it, like accents and joiners.
_SIGN, _JOINED = 0, 255
_JOINERS = (0x00AD, 0x200C, 0x200D)


def _character_kinds() -> np.ndarray:
    """The kind of each code point up to the last assigned letter, and of one sign behind it."""
    starts = [*SCRIPT_STARTS, 0x40000]
    kinds = np.zeros(0x40001, np.uint8)
    for start, end, script in zip(starts, starts[1:], SCRIPT_STARTS.values(), strict=False):
        for code in range(start, end):
            category = unicodedata.category(chr(code))[0]
            if category == "L":
                kinds[code] = 1 + _SCRIPTS.index(script)
            elif category == "M":
                kinds[code] = _JOINED
    kinds[list(_JOINERS)] = _JOINED
    return kinds


_KINDS = _character_kinds()


class LanguageModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray     # log-probability of each feature (row) in each language (column)
    uses: np.ndarray       # whether a language (column) uses a script (row)


def _code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The code points beyond ASCII that begin at ``starts``."""
    byte = [data[np.minimum(starts + i, len(data) - 1)].astype(np.int64) for i in range(4)]
    tail = [b & 0x3F for b in byte]
    return np.select(
        [byte[0] < 0xE0, byte[0] < 0xF0],
        [(byte[0] & 0x1F) << 6 | tail[1], (byte[0] & 0x0F) << 12 | tail[1] << 6 | tail[2]],
        (byte[0] & 0x07) << 18 | tail[1] << 12 | tail[2] << 6 | tail[3])


def _byte_kinds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte belongs to; never ``_JOINED``."""
    kinds = _KINDS[:256][data]
    leads = np.flatnonzero(data >= 0xC0)
    if len(leads):
        kinds[data >= 0x80] = _JOINED
        kinds[leads] = _KINDS[np.minimum(_code_points(data, leads), len(_KINDS) - 1)]
        firsts = bounds[bounds < len(data)]
        kinds[firsts[kinds[firsts] == _JOINED]] = _SIGN
        # Bytes inside a character, accents and joiners take the kind of what they follow.
        kinds = kinds[np.maximum.accumulate(np.where(kinds == _JOINED, 0, np.arange(len(data))))]
    return kinds


class _Letters(NamedTuple):
    starts: np.ndarray    # byte positions of the words
    ends: np.ndarray
    bounds: np.ndarray    # words of text i: bounds[i]:bounds[i + 1]
    scripts: np.ndarray
    features: np.ndarray  # one for each byte of the words and one behind each word
    first: np.ndarray     # first feature of each word


def _letters(piece: Slice) -> _Letters:
    """The words (runs of letters of one script) of each text and their features."""
    data = LOWER[piece.data]
    kinds = np.zeros(len(data) + 2, np.uint8)
    kinds[1:-1] = _byte_kinds(data, piece.bounds)
    cut = kinds[1:] != kinds[:-1]
    cut[piece.bounds] = True
    starts = np.flatnonzero((kinds[1:-1] != _SIGN) & cut[:-1])
    ends = np.flatnonzero((kinds[1:-1] != _SIGN) & cut[1:]) + 1
    scripts = kinds[1:-1][starts].astype(np.int64) - 1
    size = ends - starts + 1
    first = np.cumsum(size) - size
    narrow = lambda positions: positions.astype(np.int32 if len(data) < 1 << 30 else np.int64)
    at = narrow(np.arange(size.sum())) - np.repeat(narrow(first - starts), size)
    start, end = np.repeat(narrow(starts), size), np.repeat(narrow(ends), size)
    value = np.zeros(len(at), np.uint32)
    for back in range(3):
        place = at - back
        here = (place >= start) & (place < end)
        value |= np.where(here, data[np.clip(place, 0, len(data) - 1)] if len(data) else 0, 0
                          ).astype(np.uint32) << np.uint32(8 * back)
    features = ((value * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)
    return _Letters(starts, ends, np.searchsorted(starts, piece.bounds), scripts, features, first)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         smoothing: float = 0.5, script_share: float = 0.01) -> LanguageModel:
    """Learn from every row with a language: feature counts are summed on the executors, and one
    array of fixed size for each language reaches the driver.

    A language uses a script if at least ``script_share`` of its words are written in it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), dtype=object)
            for piece in byte_slices(batch.column(0), SLICE_BYTES):
                words = _letters(piece)
                owner = languages[piece.first:piece.first + len(piece.bounds) - 1]
                per_word = np.repeat(owner, np.diff(words.bounds))
                size = np.diff(np.append(words.first, len(words.features)))
                for language in set(owner):
                    mine = per_word == language
                    seen = np.concatenate([
                        np.bincount(words.features[np.repeat(mine, size)], minlength=FEATURES),
                        np.bincount(words.scripts[mine], minlength=len(_SCRIPTS))])
                    total[language] = total.get(language, 0) + seen
        yield from merged(total)

    def merged(total: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for language, seen in total.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used), pa.string()), pa.array(used),
                 pa.array(seen[used])], ["lang", "feature", "n"])

    rows = (labelled.where(F.col(lang_col).isNotNull()).select(text_col, lang_col)
            .mapInArrow(count, "lang string, feature long, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((FEATURES + len(_SCRIPTS), len(languages)))
    counts[rows["feature"], rows["lang"].map(languages.index)] = rows["n"]
    seen, scripts = counts[:FEATURES] + smoothing, counts[FEATURES:]
    return LanguageModel(languages, np.log(seen / seen.sum(axis=0)).astype(np.float32),
                         scripts >= np.maximum(1, script_share * scripts.sum(axis=0)))


def _best_labels(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through its text, all texts in step."""
    labels = np.zeros(len(scores), np.int64)
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
    first = bounds[:-1][order]
    stay = np.ones(scores.shape, dtype=bool)
    best = np.zeros(len(scores), np.int64)      # the best language up to each word
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    for step, n in enumerate(active.tolist()):
        word = first[:n] + step
        if step:
            top = value[:n].max(axis=1, keepdims=True) - penalty
            stay[word] = value[:n] >= top
            value[:n] = np.maximum(value[:n], top)
        value[:n] += scores[word]
        best[word] = value[:n].argmax(axis=1)
    last = bounds[1:][order] - 1
    current = np.zeros(len(order), np.int64)
    for step in range(len(active)):
        n = int(active[step])
        word = last[:n] - step
        if step:
            after = word + 1
            current[:n] = np.where(stay[after, current[:n]], current[:n], best[word])
        else:
            current[:n] = best[word]
        labels[word] = current[:n]
    return labels


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    penalty: float = 12.0) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``lang_score`` and ``lang_spans``.

    A span gives its first and last code point (from 0, end excluded) and its language.
    ``lang_pred`` is the language with the most bytes of words, ``lang_score`` its share of
    them. A text that is null or has no letter gets ``und``, 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                       StructField("lang", StringType())])

    def label(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        predicted, share, spans = [], [], []
        for piece in byte_slices(batch[text_col], SLICE_BYTES):
            words = _letters(piece)
            known = bool(len(words.starts) and model.languages)
            if known:
                scores = np.add.reduceat(model.scores[words.features], words.first)
                possible = model.uses[words.scripts]
                possible |= ~possible.any(axis=1, keepdims=True)
                labels = _best_labels(np.where(possible, scores, scores.min() - 100),
                                      words.bounds, penalty)
            chars = np.concatenate([[0], np.cumsum((piece.data & 0xC0) != 0x80)])
            for a, b, begin in zip(words.bounds[:-1], words.bounds[1:], piece.bounds[:-1],
                                   strict=True):
                if a == b or not known:
                    predicted.append(UNKNOWN)
                    share.append(0.0)
                    spans.append([])
                    continue
                size = np.bincount(labels[a:b], words.ends[a:b] - words.starts[a:b])
                predicted.append(model.languages[size.argmax()])
                share.append(float(size.max() / size.sum()))
                cut = np.append(a, a + 1 + np.flatnonzero(np.diff(labels[a:b])))
                ends = np.append(cut[1:], b) - 1
                spans.append([
                    {"start": s, "end": e, "lang": model.languages[k]} for s, e, k in zip(
                        (chars[words.starts[cut]] - chars[begin]).tolist(),
                        (chars[words.ends[ends]] - chars[begin]).tolist(), labels[cut].tolist(),
                        strict=True)])
        return [pa.array(predicted, pa.string()), pa.array(share, pa.float64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                    ("lang", pa.string())])))]

    return with_columns(docs, [StructField("lang_pred", StringType()),
                               StructField("lang_score", DoubleType()),
                               StructField("lang_spans", ArrayType(span))], label)
