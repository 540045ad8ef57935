"""Count the tokens of a byte-pair vocabulary with a deterministic finite-state transducer.

The transducer reads a text character by character and each transition carries the number of
tokens it adds, so a text is counted without building its tokens. It rests on two facts about
byte-pair encodings: every prefix of an encoding is the encoding of its own text, and a sequence of
tokens is an encoding exactly when each neighbouring pair is one. What a state must remember is
therefore only which vocabulary entries may still be growing, and which token stood before each.
States and transitions are made the first time a text needs them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from canopy.llm.tokens import read_file

GAP = "▁"      # stands for a space in the vocabulary


class State(dict):
    """Transitions of one state: character -> (next state, tokens added).

    ``open`` holds, for each position where a token may have begun, the characters since, the
    token before, and the tokens counted since.
    """

    def __init__(self, transducer: TokenTransducer, open: tuple):
        super().__init__()
        self._transducer, self.open = transducer, open

    def __missing__(self, char: str) -> tuple[State, int]:
        found = self[char] = self._transducer.step(self, char)
        return found


class TokenTransducer:
    """Built from a sentencepiece model of the byte-pair kind that keeps white space as it is."""

    #: Runs, and states, kept before their memory is started afresh.
    KEEP_RUNS, KEEP_STATES = 1_000_000, 400_000

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        self._rank = {}
        for i in range(library.get_piece_size()):
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
                    or library.is_unused(i)):
                self._rank[library.id_to_piece(i)] = -library.get_score(i)
        if any(GAP in p.lstrip(GAP) for p in self._rank):
            raise ValueError("a token of this vocabulary goes on after a gap between words")
        self._growing = {p[:n] for p in self._rank for n in range(1, len(p))}
        self._forget()

    def _forget(self) -> None:
        self._pairs: dict[tuple[str, str], bool] = {}
        self._states: dict[tuple, State] = {}
        self._runs: dict[str, int] = {}
        self.start = self._state((("", "", 0),))

    def _state(self, open: tuple) -> State:
        found = self._states.get(open)
        if found is None:
            found = self._states[open] = State(self, open)
        return found

    def _merge(self, text: str) -> list[str]:
        """The encoding by its definition: join the best-ranked neighbours until none can be."""
        parts = list(text)
        while len(parts) > 1:
            rank, i = min((self._rank.get(a + b, float("inf")), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == float("inf"):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, before: str, token: str) -> bool:
        key = before, token
        if key not in self._pairs:
            self._pairs[key] = self._merge(before + token) == [t for t in key if t]
        return self._pairs[key]

    def step(self, state: State, char: str) -> tuple[State, int]:
        """The next state, and the tokens that ``char`` adds (fewer than none when it joins some)."""
        if char not in self._rank:          # written as one token for each of its bytes
            return self.start, len(char.encode())
        grown = [(part + char, before, since) for part, before, since in state.open]
        token, since = next((p, n) for p, before, n in grown
                            if p in self._rank and self._follows(before, p))
        added = 1 - since
        return self._state((*((p, before, n + added) for p, before, n in grown
                              if p in self._growing), ("", token, 0))), added

    def run(self, text: str) -> int:
        """Tokens of a run that begins at a gap between words, where every state is the same."""
        found = self._runs.get(text)
        if found is None:
            state, found = self.start, 0
            for char in text.replace(" ", GAP):
                state, added = state[char]
                found += added
            if len(text) <= 64:
                self._runs[text] = found
        return found

    def _closed(self, text: str) -> int:
        return sum(map(self.run, _RUNS.findall(text)))

    def chunk_map(self, chunk: str) -> tuple[str, int, str | None]:
        """What a chunk does to the state before it: ``head`` is still read from that state; after
        the first gap behind a word the outcome is the same for every state, ``count`` tokens and
        then ``tail``, the run that the next chunk may go on with. Without such a gap the whole
        chunk is head, and tail is None."""
        gap = _GAP_AFTER_WORD.search(chunk)
        if gap is None:
            return chunk, 0, None
        *runs, tail = _RUNS.findall(chunk, gap.end())
        return chunk[:gap.end()], sum(map(self.run, runs)), tail

    def count(self, text: str, chunk: int = 1 << 16) -> int:
        """Tokens of a text: its chunks are mapped one by one, and the maps composed in order."""
        if len(self._runs) > self.KEEP_RUNS:
            self._runs = {}
        if len(self._states) > self.KEEP_STATES:
            self._forget()
        if not text:
            return 0
        text = text.replace(GAP, " ")
        total, tail = 0, [" "]              # the vocabulary's texts begin with a gap
        for head, count, rest in (self.chunk_map(text[i:i + chunk]) for i in range(0, len(text), chunk)):
            tail.append(head)
            if rest is not None:
                total += self._closed("".join(tail)) + count
                tail = [rest]
        return total + self._closed("".join(tail))


_RUNS = re.compile(" *[^ ]+| +")
_GAP_AFTER_WORD = re.compile("[^ ](?= )")


@lru_cache(maxsize=2)
def _transducer(model: bytes) -> TokenTransducer:
    return TokenTransducer(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``) per row.

    Counts are those of the model's own library without begin or end tokens. A null or empty text
    has none; repeated rows are counted each; other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_file(docs.sparkSession, model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = [transducer.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
