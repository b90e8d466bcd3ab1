"""Token counts from a finite-state transducer compiled from the tokenizer.

A byte-pair tokenizer joins the best scored pair of neighbours until no join
is left.  Two facts make that finite-state.  Every prefix of a text that ends
between two final tokens is tokenized as if it stood alone, so the tokens of a
prefix are those of a shorter prefix and one last token.  And a row of tokens
is a final one exactly if each pair of neighbours is.  The last token at a
position therefore depends only on the last tokens at the few earlier
positions from which a vocabulary entry can still reach it.  These positions
and the differences of their token counts are the transducer's state; each
transition is annotated with the change of the token count.

States are built when a text first needs them.  Texts are cut into chunks that
run side by side as numpy lanes.  A chunk maps the state before it to the
state and count after it.  Chunks that begin a word map every state alike;
the others are composed in a scan that reruns a chunk only if the state handed
to it differs from the one it was run with.
"""

from __future__ import annotations

from collections.abc import Iterator
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.corpus import kept_in_worker

SPACE = "▁"
CHUNK = 64
#: Room for symbols in a transition's key: state * SYMBOLS + symbol.
SYMBOLS = 1 << 16


class Transitions:
    """Hash table from transition keys to packed results, looked up by whole arrays."""

    def __init__(self) -> None:
        self.used = 0
        self.keys = np.full(1 << 16, -1, dtype=np.int64)
        self.values = np.zeros(1 << 16, dtype=np.int32)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free slot where it would go."""
        last = np.uint64(len(self.keys) - 1)
        at = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) & last
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        while len(open_):
            at[open_] = (at[open_] + np.uint64(1)) & last
            there = self.keys[at[open_]]
            open_ = open_[(there != keys[open_]) & (there >= 0)]
        return at

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store distinct keys that are not in the table yet."""
        if 2 * (self.used + len(keys)) > len(self.keys):
            full = self.keys >= 0
            keys = np.concatenate((keys, self.keys[full]))
            values = np.concatenate((values, self.values[full]))
            size = 1 << (4 * len(keys)).bit_length()
            self.keys = np.full(size, -1, dtype=np.int64)
            self.values = np.zeros(size, dtype=np.int32)
            self.used = 0
        self.used += len(keys)
        while len(keys):
            at = self.slot(keys)
            free, first = np.unique(at, return_index=True)  # one key for each free slot
            self.keys[free], self.values[free] = keys[first], values[first]
            keys, values = np.delete(keys, first), np.delete(values, first)


class TokenCounter:
    """Counts the tokens of texts for one sentencepiece byte-pair model."""

    def __init__(self, model_file: str, most_states: int = 250_000):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        m = self.model
        self.scores = {
            m.id_to_piece(i): m.get_score(i) for i in range(m.get_piece_size())
            if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("the vocabulary has entries that run over a word's end")
        # Characters outside the vocabulary differ only in their number of bytes, so one of
        # each length stands for all.
        self.stand_ins = [next(chr(c) for c in range(first, last) if chr(c) not in self.scores)
                          for first, last in ((0, 0x80), (0x80, 0x800), (0x800, 0xD800), (0x10000, 0x110000))]
        self.prefixes = {p[:i] for p in self.scores for i in range(1, len(p))}
        self.final: dict[tuple[str, ...], bool] = {}
        self.most_states = most_states
        self.forget()

    def forget(self) -> None:
        """Start with no state but the first; bounds the memory used."""
        self.symbols: dict[int, int] = {}
        self.names: list[str] = []
        self.states: dict[tuple, int] = {}
        self.keys: list[tuple] = []
        self.table = Transitions()
        self.columns = np.full(0x110000, -1, dtype=np.int32)
        self.state((("", "", 0),))

    def joined(self, symbols: list[str]) -> list[str]:
        """The byte-pair rule itself, for the short texts that define the states."""
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in
                        enumerate(zip(symbols, symbols[1:], strict=False)) if a + b in self.scores),
                       default=None)
            if best is None:
                return symbols
            i = -best[1]
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2:]]

    def stays(self, *tokens: str) -> bool:
        """Whether the tokenizer leaves this row of tokens as it is."""
        if tokens not in self.final:
            if len(self.final) > 500_000:
                self.final.clear()
            self.final[tokens] = self.joined(list("".join(tokens))) == list(tokens)
        return self.final[tokens]

    def state(self, key: tuple) -> int:
        if key not in self.states:
            self.states[key] = len(self.keys)
            self.keys.append(key)
        return self.states[key]

    def transition(self, state: int, symbol: int) -> int:
        """Packed next state and change of the token count (plus 128)."""
        char = self.names[symbol]
        last, added = None, 0
        for text, before, count in self.keys[state]:
            token = text + char
            if token in self.scores and self.stays(token) and (
                    not before or self.stays(before, token)):
                last, added = token, count + 1
        if last is None:  # not in the vocabulary: spelled in bytes, joins nothing
            last, added = "", len(char.encode())
        last = intern(last)
        key = (*((intern(text + char), before, count - added) for text, before, count in self.keys[state]
                 if text + char in self.prefixes), ("", last, 0))
        return self.state(key) << 8 | added + 128

    def known(self, codes: np.ndarray) -> np.ndarray:
        """Table columns of the code points, adding those not yet seen."""
        found = self.columns[codes]
        for code in np.unique(codes[found < 0]).tolist():
            char = chr(code)
            name = char if char in self.scores else self.stand_ins[len(char.encode()) - 1]
            if ord(name) not in self.symbols:
                self.symbols[ord(name)] = len(self.names)
                self.names.append(name)
            self.columns[code] = self.symbols[ord(name)]
        return self.columns[codes]

    def run(self, symbols, starts, sizes, entry):
        """Run chunks side by side; returns the state after each and its count."""
        order = np.argsort(-sizes, kind="stable")
        state, count = entry[order].astype(np.int64), np.zeros(len(order), dtype=np.int64)
        at, left = starts[order], np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left")
        for step, n in enumerate(left.tolist()):
            keys = state[:n] * SYMBOLS + symbols[at[:n] + step]
            slots = self.table.slot(keys)
            new = np.flatnonzero(self.table.keys[slots] < 0)
            if len(new):
                new = np.unique(keys[new])
                self.table.add(new, np.array(
                    [self.transition(*divmod(key, SYMBOLS)) for key in new.tolist()]))
                slots = self.table.slot(keys)
            packed = self.table.values[slots]
            state[:n] = packed >> 8
            count[:n] += (packed & 255) - 128
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return state[back], count[back]

    def counts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if len(self.keys) > self.most_states:
            self.forget()
        shown = self.model.normalize(texts) if texts else []
        sizes = np.array([len(t) for t in shown], dtype=np.int64)
        codes = np.frombuffer("".join(shown).encode("utf-32-le", "surrogatepass"), "<u4")
        if not len(codes):
            return np.zeros(len(texts), dtype=np.int64)
        symbols = self.known(codes)
        space = codes == ord(SPACE)
        first = np.zeros(len(codes), dtype=bool)
        first[np.concatenate(([0], np.cumsum(sizes)))[:-1][sizes > 0]] = True
        word = first | space & ~np.concatenate(([False], space[:-1]))
        begins = np.flatnonzero(word)
        lengths = np.diff(np.append(begins, len(codes)))
        per_word = -(-lengths // CHUNK)
        nth = np.arange(per_word.sum()) - np.repeat(np.cumsum(per_word) - per_word, per_word)
        starts = np.repeat(begins, per_word) + CHUNK * nth
        chunk = np.diff(np.append(starts, len(codes)))
        entry = np.zeros(len(starts), dtype=np.int64)
        after, count = self.run(symbols, starts, chunk, entry)
        while True:
            handed = np.where(nth > 0, np.concatenate(([0], after[:-1])), 0)
            wrong = np.flatnonzero(handed != entry)
            if not len(wrong):
                break
            entry[wrong] = handed[wrong]
            after[wrong], count[wrong] = self.run(
                symbols, starts[wrong], chunk[wrong], entry[wrong])
        total = np.concatenate(([0], np.cumsum(count)))
        ends = np.searchsorted(starts, np.cumsum(sizes), "left")
        return np.diff(total[np.concatenate(([0], ends))])


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    Counts cover the whole text, without begin or end tokens.  A null text
    counts as empty and has no tokens; repeated rows and null ids stay; other
    columns are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept_in_worker(f"counter {model_file}", lambda: TokenCounter(model_file))
        for batch in batches:
            found = [counter.counts([t or "" for t in batch.column(2).slice(i, 500).to_pylist()])
                     for i in range(0, batch.num_rows, 500)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array(np.concatenate(found) if found else [], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    return (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                    F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
        .mapInArrow(counted, "doc_id bigint, n_bytes bigint, n_tokens bigint")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
