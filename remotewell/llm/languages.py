"""Language identification by word with a linear-chain conditional random field.

Every word of a text gets a language.  A word speaks for languages through its
beginning and end, its letter triples and, where it was seen in training, itself;
learned transitions tie it to the words beside it.  The forward-backward
algorithm gives each word's probabilities, so a text that switches languages
shows its shares, and its main language is the one with the largest share.

Texts are handled as arrays of code points, many at a time.  Chains are computed
in pieces of equal length at once and then joined, so one very long text costs as
much per word as many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remotewell.llm.common import key_and_text, pieces

#: Most texts per language that the model is fitted on, about (a random choice by key), and most characters of them.
TEXTS_PER_LANGUAGE, CHARACTERS_PER_LANGUAGE = 200, 4_000_000
PASSES = 4
FEATURES = 1 << 17
PIECE = 64
#: Characters handled at a time, multiplied by the square of the number of languages, as the memory they take is.
CHUNK = 4_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, 0 for what isn't a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts (0 between words), the first letter of each word, and each text's number of words."""
    points = np.frombuffer("\n".join(["", *(t or "" for t in texts), ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letters()[points]
    known = letters > 0
    first = np.flatnonzero(known[1:] & ~known[:-1]) + 1
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    return letters, first, np.diff(np.searchsorted(first, ends, "right"), prepend=0)


def features(letters: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each letter triple, and (words x 7) those of beginnings, ends and the word itself."""
    x = letters * np.uint32(0x9E3779B1)
    before, after = np.roll(x, 1), np.roll(x, -1)
    triple = (before ^ (x << np.uint32(5)) ^ (x >> np.uint32(7))) * np.uint32(0x85EBCA6B) ^ after
    gaps = np.flatnonzero(letters == 0)
    stop = gaps[np.searchsorted(gaps, first)]
    length = stop - first

    def run(start: np.ndarray, count: int, kind: int) -> np.ndarray:
        out = np.full(len(start), kind, np.uint32)
        for i in range(count):
            at = start + i
            out = (out ^ np.where((at >= first) & (at < stop), letters[np.minimum(at, len(letters) - 1)], 0)
                   .astype(np.uint32)) * np.uint32(0x01000193)
        return out

    four, last = run(first, 4, 7), run(stop - 4, 4, 8)
    own = np.stack([run(first, 1, 1), run(first, 2, 2), run(first, 3, 3), run(stop - 1, 1, 4), run(stop - 2, 2, 5),
                    run(stop - 3, 3, 6), four ^ (last * np.uint32(31)) ^ length.astype(np.uint32)], 1)
    return _number(triple), _number(own)


def _number(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(15)).astype(np.int64) % FEATURES


def emissions(weights: np.ndarray, triples: np.ndarray, own: np.ndarray, first: np.ndarray,
              letters: np.ndarray) -> np.ndarray:
    """Each word's potential per language."""
    if not len(first):
        return np.zeros((0, weights.shape[1]), np.float32)
    each = weights[triples]
    each[letters == 0] = 0
    score = np.add.reduceat(each, first, axis=0) + weights[own].sum(1)
    return np.exp(score - score.max(1, keepdims=True)) + 1e-9


def chain(potential: np.ndarray, move: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Forward variables of all words, scaled to sum 1, for texts of the given word counts standing in a row."""
    kinds, pieces = len(move), -(-counts // PIECE)
    place = np.arange(len(potential)) + np.repeat(
        np.cumsum(pieces * PIECE) - pieces * PIECE - np.cumsum(counts) + counts, counts)
    padded = np.ones((int(pieces.sum()) * PIECE, kinds), np.float32)
    padded[place] = potential
    padded = padded.reshape(-1, PIECE, kinds)
    # From every language the word before a piece may have, all at once.
    state = np.broadcast_to(np.eye(kinds, dtype=np.float32), (len(padded), kinds, kinds))
    states = np.empty((len(padded), PIECE, kinds, kinds), np.float32)
    for t in range(PIECE):
        state = (state @ move) * padded[:, t, None, :]
        state = state / state.sum((1, 2), keepdims=True)
        states[:, t] = state
    # Then through the pieces of each text, one after the other.
    start = np.full((len(padded), kinds), 1 / kinds, np.float32)
    head = np.cumsum(pieces) - pieces
    for i in range(1, int(pieces.max(initial=0))):
        at = head[pieces > i] + i
        begun = np.einsum("nk,nkl->nl", start[at - 1], states[at - 1, -1])
        start[at] = begun / begun.sum(1, keepdims=True)
    out = np.einsum("nk,ntkl->ntl", start, states).reshape(-1, kinds)[place]
    return out / out.sum(1, keepdims=True)


def marginals(potential: np.ndarray, move: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word's probability per language, with the forward and backward variables."""
    ahead = chain(potential, move, counts)
    back = chain(potential[::-1], np.ascontiguousarray(move.T), counts[::-1])[::-1]
    each = ahead * back / potential
    return each / each.sum(1, keepdims=True), ahead, back


def fit(texts: list[str], labels: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transitions, by gradient steps on the likelihood of every word having its text's language."""
    weights, trans = np.zeros((FEATURES, kinds), np.float32), np.zeros((kinds, kinds), np.float32)
    paid, paid_trans = np.full(weights.shape, 1e-2, np.float32), np.full(trans.shape, 1e-2, np.float32)
    order = np.random.default_rng(0).permutation(len(texts))
    for _ in range(PASSES):
        for i in range(0, len(order), 32):
            part = order[i:i + 32]
            letters, first, counts = words([texts[j] for j in part])
            if not len(first):
                continue
            triples, own = features(letters, first)
            move = np.exp(trans - trans.max())
            each, ahead, back = marginals(emissions(weights, triples, own, first, letters), move, counts)
            label = np.repeat(labels[part], counts)
            error = -each
            error[np.arange(len(label)), label] += 1
            word = np.cumsum(np.bincount(first, minlength=len(letters))) - 1
            inside = np.flatnonzero(letters)
            where = np.concatenate([triples[inside], own.ravel()])
            which = np.concatenate([word[inside], np.repeat(np.arange(len(first)), own.shape[1])])
            step = np.stack([np.bincount(where, error[which, k], FEATURES) for k in range(kinds)], 1) / len(first)
            paid += step ** 2
            weights += (0.5 * step / np.sqrt(paid)).astype(np.float32)
            next_ = np.ones(len(first), bool)
            next_[np.cumsum(counts[counts > 0]) - 1] = False
            at = np.flatnonzero(next_)
            both = ahead[at, :, None] * move * back[at + 1, None, :]
            step = -(both / both.sum((1, 2), keepdims=True)).sum(0)
            np.add.at(step, (label[at], label[at + 1]), 1)
            step = step / max(1, len(at)) - 1e-3 * trans
            paid_trans += step ** 2
            trans += (0.5 * step / np.sqrt(paid_trans)).astype(np.float32)
    return weights, np.exp(trans - trans.max(initial=0))


def sample_texts(docs: DataFrame, lang: str, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` rows of each language, fewer where texts are long, chosen by ``doc_id``."""
    known = docs.where(F.col(lang).isNotNull())
    counts = {row[0]: max(row[1], row[2] * per_language / CHARACTERS_PER_LANGUAGE) for row in known.groupBy(lang).agg(
        F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).collect()}
    if not counts:
        return known
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, per_language / n)))
    return known.where(draw < F.element_at(share, F.col(lang)))


def identify_languages(docs: DataFrame, examples: DataFrame, key: str = "doc_id", text: str = "text",
                       lang: str = "lang") -> DataFrame:
    """The main language of every document.

    ``examples`` has texts with their language; about ``TEXTS_PER_LANGUAGE`` of
    each language are learned from, and rows without a language are skipped.
    Returns ``doc_id``, ``lang_pred``, ``score`` (the language's mean probability
    over all words) and ``shares`` (the same for each language).  A text that is
    null, empty or without letters has ``und`` and score 0, as has every text if
    there are no examples.  Repeated rows are kept; other columns are ignored.
    """
    known = examples.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"),
                            F.col(f"`{lang}`").alias("lang")).where("text is not null")
    sample = sample_texts(known, "lang").toPandas().sort_values(["doc_id", "text"], ignore_index=True)
    names = sorted(sample["lang"].unique())
    labels = np.searchsorted(np.array(names, object), sample["lang"]) if names else np.zeros(0, np.int64)
    weights, move = fit(sample["text"].to_list(), labels, len(names))
    rows = key_and_text(docs, key, text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    chunk = max(1, CHUNK // max(1, len(names)) ** 2)

    def shares(texts: list[str | None]) -> np.ndarray:
        letters, first, counts = words(texts)
        out = np.zeros((len(texts), len(names)))
        if len(first) and names:
            triples, own = features(letters, first)
            each, _, _ = marginals(emissions(weights, triples, own, first, letters), move, counts)
            some = counts > 0
            out[some] = np.add.reduceat(each.astype(np.float64), (np.cumsum(counts) - counts)[some], axis=0)
            out[some] /= counts[some, None]
        return out

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1024):
            texts = batch["text"].to_pylist()
            sizes = np.cumsum([0, *(len(t or "") for t in texts)]) // chunk
            cuts = [0, *(np.flatnonzero(np.diff(sizes[:-1])) + 1).tolist(), len(texts)]
            each = [shares(texts[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
            each = np.concatenate(each) if each else np.zeros((0, len(names)))
            best = each.max(1, initial=0)
            named = [names[i] if top > 0 else UNKNOWN for i, top in zip(each.argmax(1), best)] if names \
                else [UNKNOWN] * len(texts)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(named, pa.string()), pa.array(np.minimum(best, 1.0)),
                pa.array([dict(zip(names, row)) if top > 0 else {} for row, top in zip(each.tolist(), best)],
                         pa.map_(pa.string(), pa.float64()))], ["doc_id", "lang_pred", "score", "shares"])

    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, shares map<string,double>")
