"""Encode texts with a given byte-pair vocabulary, and decode them again.

The vocabulary is a ``tokenizers`` file of the word kind: texts are split at
white space and by the file's pattern, each word's last symbol carries an end
mark, and merges never cross words. Its normalizer, pattern, merges and special
tokens are followed; nothing is trained.

A task encodes each distinct word once, all of them together. An index maps
every pair of neighbouring symbols that can merge to all its places; the pairs
are taken by rank, lowest first, merged at all places at once, and the lists of
the new neighbours are brought up to date.

A null or empty text has no tokens. Repeated texts get equal tokens.
"""

from __future__ import annotations

import heapq
import json
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetdoc.llm.storage import give_back, on_batches
from fleetdoc.llm.words import gather, pieces

# Bytes of text that a task encodes at a time, however much it receives at once.
TEXT_BYTES = 4 << 20
# Distinct words whose tokens a task keeps at hand, distinct words split at a time, and words whose tokens it returns at a time.
KEPT_WORDS, SPLIT_WORDS, SENT_WORDS = 1_000_000, 1 << 14, 1 << 18


def _byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Numbers(dict):
    """Numbers keys from 0 on as they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Merges words by an index of pair occurrences."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, vocab = parts["model"], parts["model"]["vocab"]
        self._normalizer = Tokenizer.from_str(definition).normalizer
        self._pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self._split = regex.compile("|".join(f"({regex.escape(x)})" for x in sorted(self._special, key=len)[::-1])
                                    or r"(?!)")
        end, symbols = model["end_of_word_suffix"], _byte_symbols()
        self._inner = np.array([vocab[x] for x in symbols], dtype=np.int32)
        self._last = np.array([vocab[x + end] for x in symbols], dtype=np.int32)
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        self._results = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self._pairs = keys
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 where they never merge."""
        keys = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[place] == keys, self._ranks[place], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, joined, and where each word's start (and the end)."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum(lengths)
        symbols = self._inner[data]
        symbols[ends - 1] = self._last[data[ends - 1]]
        # Symbols are linked both ways inside their word; -1 ends it. The extra
        # cell takes what is written past an end.
        after, before = np.arange(1, len(data) + 2, dtype=np.int32), np.arange(-1, len(data), dtype=np.int32)
        after[ends - 1] = -1
        before[ends - lengths] = -1
        symbols = np.append(symbols, np.int32(-1))
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray) -> None:
            """Enter pairs into the index by the place of their left symbol."""
            ranks = self._rank(symbols[places], symbols[after[places]])
            some = ranks >= 0
            places, ranks = places[some], ranks[some]
            if len(ranks) == 0:
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for start, end in zip(cuts, [*cuts[1:], len(ranks)], strict=True):
                rank = int(ranks[start])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[start:end])

        for at in range(0, len(data), 1 << 18):
            note((at + np.flatnonzero(after[at:min(at + (1 << 18), len(data))] >= 0)).astype(np.int32))
        while active:
            rank = heapq.heappop(active)
            places = index.pop(rank)
            places = np.unique(np.concatenate(places)) if len(places) > 1 else places[0]
            left, right = int(self._pairs[rank]) >> 32, int(self._pairs[rank]) & 0xFFFFFFFF
            follow = after[places]
            good = (symbols[places] == left) & (follow >= 0) & (symbols[follow] == right)
            places = places[good]
            if left == right and len(places) > 1:
                places = self._apart(places, after)
            if len(places) == 0:
                continue
            gone = after[places]
            symbols[places], symbols[gone] = self._results[rank], -1
            after[places] = after[gone]
            before[after[places]] = np.where(after[places] >= 0, places, before[-1])
            prior = before[places]
            note(np.concatenate([prior[prior >= 0], places[after[places] >= 0]]))
        kept = np.flatnonzero(symbols[:-1] >= 0)
        return symbols[kept], np.searchsorted(kept, np.concatenate([[0], ends]))

    @staticmethod
    def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of overlapping pairs of one symbol, every other, from the left."""
        out, taken = [], -1
        for place, follow in zip(places.tolist(), after[places].tolist(), strict=True):
            if place != taken:
                out.append(place)
                taken = follow
        return np.array(out, dtype=np.int32)

    def _words(self, chunks: list[str]):
        """Words of each text; pairs with a mark for special tokens where a text has any."""
        # Texts without white space are normalized together.
        plain = [x for x in chunks if x.isprintable() and x]
        joined = " ".join(plain)
        if self._split.search(joined):
            plain = []
        normal = iter(self._normalizer.normalize_str(joined).split(" ") if plain else ())
        for chunk in chunks:
            if plain and chunk and chunk.isprintable():
                yield self._pattern.findall(next(normal))
            else:
                yield tuple((w, piece in self._special) for piece in self._split.split(chunk) if piece
                            for w in ((piece,) if piece in self._special
                                      else self._pattern.findall(self._normalizer.normalize_str(piece))))

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of texts without spaces, joined, and where each text's start (and the end)."""
        numbers, parts, sizes = Numbers(), [], []
        runs = (chunks[at:at + SPLIT_WORDS] for at in range(0, len(chunks), SPLIT_WORDS))
        for words in chain.from_iterable(map(self._words, runs)):
            parts += [-1 - self._special[w] if special else numbers[w] for w, special in words] if isinstance(
                words, tuple) else map(numbers.__getitem__, words)
            sizes.append(len(parts))
        tokens, first = self.merge([w.encode() for w in numbers]) if numbers else (np.zeros(0, np.int64), np.zeros(1, np.int64))
        # Special tokens are words of their own behind the others.
        special = sorted(self._special.values())
        first = np.concatenate([first, len(tokens) + np.arange(1, len(special) + 1)])
        tokens = np.concatenate([tokens, np.array(special, dtype=np.int64)])
        word = np.array(parts, dtype=np.int64)
        marked = word < 0
        word[marked] = len(numbers) + np.searchsorted(special, -1 - word[marked])
        flat, ends = gather(tokens, first, word)
        return flat, ends[np.array([0, *sizes])]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, the ids of the whole text, from the tokenizer file ``vocabulary``.

    An input column of that name is replaced.
    """
    docs = docs.drop("tokens")
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        encoder, known = Encoder(definition.value), Numbers()
        # Parsing takes more memory than what it leaves.
        give_back()
        values, first = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        for batch, *_ in pieces(batches, text, TEXT_BYTES):
            if len(known) > KEPT_WORDS:
                known, values, first = Numbers(), values[:0], first[:1]
            rows = []
            for x in batch.column(text):
                words = (x.as_py() or "").replace("\n", " ").split(" ")
                rows.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
            fresh = list(islice(known, len(first) - 1, None))
            if fresh:
                more, ends = encoder.encode(fresh)
                first = np.concatenate([first, len(values) + ends[1:]])
                values = np.concatenate([values, more.astype(np.int32)])
            at = 0
            while at < len(rows):
                end, held = at, 0
                while end < len(rows) and held < SENT_WORDS:
                    held += len(rows[end])
                    end += 1
                tokens, ends = gather(values, first, np.concatenate(rows[at:end]))
                ends = ends[np.cumsum([0, *map(len, rows[at:end])])]
                part = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens))],
                    [*part.schema.names, "tokens"])
                at = end

    return docs.mapInArrow(on_batches(encode), T.StructType([*docs.schema, T.StructField("tokens", T.ArrayType(T.IntegerType()))]))


def decode_tokens(docs: DataFrame, vocabulary: str, tokens: str = "tokens") -> DataFrame:
    """``docs`` with ``decoded``, the text that the ids in ``tokens`` stand for.

    The file's decoder joins the tokens, or a space where it names none. Null
    tokens give a null text; an input column of the name is replaced.
    """
    docs = docs.drop("decoded")
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches):
        tokenizer = Tokenizer.from_str(definition.value)
        names = np.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], dtype=object)
        join = tokenizer.decoder.decode if tokenizer.decoder else " ".join
        for batch in batches:
            column = batch.column(tokens)
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [None if x.as_py() is None else join(names[x.values.to_numpy()].tolist())
                         for x in column.slice(at, 500)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "decoded"])

    return docs.mapInArrow(on_batches(decode), T.StructType([*docs.schema, T.StructField("decoded", T.StringType())]))
