"""A word-level BPE tokenizer compiled to a deterministic transducer whose transitions count tokens.

The transducer reads code points and fuses lower-casing, pre-tokenization and BPE merges into one
step. Merges need only finite state, which follows from Berglund and van der Merwe, "Formalizing BPE
Tokenization" (2023): a token sequence is a word's encoding if and only if every adjacent pair would be
encoded that way in isolation. A state therefore tracks only the active *threads* (partial matches). Each
holds the trie node of a token prefix, the previous token, and the count of preceding tokens not yet emitted.

The full transition table is far too large to precompute, and a corpus uses little of it. Transitions are
therefore compiled on first use, like the lazy DFA of a regular expression engine.
"""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
from tokenizers import Regex, normalizers

START_STATE = 0

# The pre-tokenization pattern of the supported tokenizers, and the contractions that it matches.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLASS_PATTERNS = {"letter": r"\p{L}", "digit": r"\p{N}", "space": r"\s"}

# A lone surrogate never occurs in valid text, so it is a safe sentinel for special tokens.
_SPECIAL = "\ud800"
_WORD_END = 256
# Token ids follow creation order: single bytes, end-of-word bytes, then merges by rank.
_FIRST_MERGE = 512
_NO_TOKEN = -1
_CODE_POINT_BITS = 21
_WORD_START_THREADS = ((0, _NO_TOKEN, 0),)

Threads = tuple[tuple[int, int, int], ...]


class Vocabulary:
    """A tokenizer's tokens, stored as a byte trie, and its BPE merge rules."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

        word_suffix = config["model"]["end_of_word_suffix"]
        alphabet = _bytes_to_unicode()
        token_ids = {
            token: index
            for index, token in enumerate(
                [*alphabet, *(char + word_suffix for char in alphabet)]
            )
        }
        token_symbols = [(byte,) for byte in range(256)] + [
            (byte, _WORD_END) for byte in range(256)
        ]
        self._halves: list[tuple[int, int] | None] = [None] * _FIRST_MERGE
        self._merges: dict[tuple[int, int], int] = {}
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = token_ids.get(left), token_ids.get(right)
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if None not in pair and self._stay_apart(*pair):
                token_ids[left + right] = self._merges[pair] = len(token_symbols)
                self._halves.append(pair)
                token_symbols.append(token_symbols[pair[0]] + token_symbols[pair[1]])

        self._children: dict[int, int] = {}
        self._tokens: dict[int, int] = {}
        for token, symbols in enumerate(token_symbols):
            node = 0
            for symbol in symbols:
                node = self._children.setdefault(
                    node + symbol, (len(self._children) + 1) * (_WORD_END + 1)
                )
            self._tokens[node] = token

    def symbols(self, text: str) -> str:
        """Prepare transducer input: replace special tokens with a sentinel and normalize the rest to NFC."""
        parts = self._specials.split(text)
        if not unicodedata.is_normalized("NFC", text):
            parts = map(normalizers.NFC().normalize_str, parts)
        return _SPECIAL.join(parts)

    def extend(self, threads: Threads, chars: str) -> Threads:
        """Advance the threads over part of a word. Each byte ends exactly one valid token and starts a new thread."""
        for byte in chars.encode():
            active = [
                (child, *rest)
                for node, *rest in threads
                if (child := self._children.get(node + byte))
            ]
            threads = (*active, (0, *self._last_token(active)))
        return threads

    def finish(self, threads: Threads) -> int:
        """Return the number of tokens still to emit if the word ends here."""
        if threads == _WORD_START_THREADS:
            return 0
        return self._last_token(
            [(self._children.get(node + _WORD_END), *rest) for node, *rest in threads]
        )[1]

    def _last_token(self, threads: list[tuple]) -> tuple[int, int]:
        for node, prev_token, count in threads:
            token = self._tokens.get(node)
            if token is not None and (
                prev_token == _NO_TOKEN or self._stay_apart(prev_token, token)
            ):
                return token, count + 1
        raise ValueError(
            "The tokenizer's merges are not in the order in which they were learnt"
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge crosses the boundary of two tokens, by undoing their merges in reverse order."""
        limit = len(self._halves)
        while self._merges.get((left, right), limit) >= limit:
            if left < _FIRST_MERGE and right < _FIRST_MERGE:
                return True
            if left > right:
                limit, left = left, self._halves[left][1]
            else:
                limit, right = right + 1, self._halves[right][0]
        return False


class Transducer:
    """A lazily compiled transducer for a vocabulary. States are identified by integer ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._readings: dict[int, list[tuple[str, str]]] = {}
        self._states: list[tuple[str, Threads]] = [("space", _WORD_START_THREADS)]
        self.forget(START_STATE)

    @property
    def transitions(self) -> int:
        return len(self._table)

    def forget(self, state_id: int) -> int:
        """Clear the cached states and transitions, and return the new id of the given state, which stays valid."""
        active_state, self._states = self._states[state_id], self._states[:1]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._table = _IntHashTable()
        return self._number(active_state)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process rows of code points in lockstep, each from its own state. Return final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for code_points in np.ascontiguousarray(chunks.T):
            keys = states << _CODE_POINT_BITS | code_points
            transitions = self._table.get(keys)
            if (missing := np.flatnonzero(transitions < 0)).size:
                new_keys, inverse = np.unique(keys[missing], return_inverse=True)
                new_transitions = np.array(
                    [
                        self._compile(*divmod(key, 1 << _CODE_POINT_BITS))
                        for key in new_keys.tolist()
                    ]
                )
                self._table.put(new_keys, new_transitions)
                transitions[missing] = new_transitions[inverse]
            states = transitions >> 32
            counts += transitions & 0xFFFFFFFF
        return states, counts

    def _number(self, state: tuple[str, Threads]) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, state_id: int, code_point: int) -> int:
        """Compile a transition, with the target state in the high 32 bits and the emitted token count in the low 32."""
        (mode, threads), emitted = self._states[state_id], 0
        if code_point not in self._readings:
            self._readings[code_point] = _reading(chr(code_point))
        for char, char_class in self._readings[code_point]:
            mode, threads, num_completed = self._read(mode, threads, char, char_class)
            emitted += num_completed
        if min_count := min([count for _, _, count in threads]):
            threads = tuple(
                [
                    (node, prev_token, count - min_count)
                    for node, prev_token, count in threads
                ]
            )
        return self._number((mode, threads)) << 32 | emitted + min_count

    def _read(
        self, mode: str, threads: Threads, char: str, char_class: str
    ) -> tuple[str, Threads, int]:
        """Pre-tokenize one character. ``mode`` is the current word's character class, or a contraction prefix."""
        vocab = self.vocabulary
        if mode == char_class and char_class in ("letter", "other"):
            return mode, vocab.extend(threads, char), 0
        if mode.startswith("'"):
            if mode + char in _CONTRACTIONS:
                return (
                    "space",
                    _WORD_START_THREADS,
                    vocab.finish(vocab.extend(_WORD_START_THREADS, mode + char)),
                )
            if any(
                contraction.startswith(mode + char) for contraction in _CONTRACTIONS
            ):
                return mode + char, _WORD_START_THREADS, 0
            apostrophe = vocab.extend(_WORD_START_THREADS, "'")
            if mode == "'":
                return self._read("other", apostrophe, char, char_class)
            mode, threads, num_completed = self._read(
                "letter", vocab.extend(_WORD_START_THREADS, mode[1:]), char, char_class
            )
            return mode, threads, vocab.finish(apostrophe) + num_completed
        num_completed = vocab.finish(threads)
        if char == "'":
            return char, _WORD_START_THREADS, num_completed
        if char_class in ("letter", "other"):
            return char_class, vocab.extend(_WORD_START_THREADS, char), num_completed
        num_standalone = (
            vocab.finish(vocab.extend(_WORD_START_THREADS, char))
            if char_class == "digit"
            else int(char_class == "special")
        )
        return "space", _WORD_START_THREADS, num_completed + num_standalone


class _IntHashTable:
    """A hash table of non-negative integers with vectorised linear probing. Missing keys return -1."""

    def __init__(self, bits: int = 10) -> None:
        self._bits, self._filled = bits, 0
        self._slots = np.full((1 << bits, 2), -1)

    def __len__(self) -> int:
        return self._filled

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self._slots[self._probe(keys), 1]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. Keys must be distinct and not already in the table."""
        while 3 * (self._filled + len(keys)) > len(self._slots):
            entries = self._slots[self._slots[:, 0] >= 0]
            self.__init__(self._bits + 1)
            self.put(*entries.T)
        self._filled += len(keys)
        while keys.size:
            indices = self._probe(keys)
            self._slots[indices, 0] = keys
            inserted = self._slots[indices, 0] == keys
            self._slots[indices[inserted], 1] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key's slot, or of the empty slot where it would be inserted."""
        indices = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)
        stored_keys = self._slots[:, 0]
        pending = np.flatnonzero(stored_keys[indices] != keys)
        while (pending := pending[stored_keys[indices[pending]] >= 0]).size:
            indices[pending] = (indices[pending] + 1) % len(stored_keys)
            pending = pending[stored_keys[indices[pending]] != keys[pending]]
        return indices


def _reading(char: str) -> list[tuple[str, str]]:
    """Lower-case a character and classify each resulting one, using ``tokenizers`` so that Unicode versions match."""
    if char == _SPECIAL:
        return [(char, "special")]
    replacers = {
        char_class: normalizers.Replace(Regex(pattern), "")
        for char_class, pattern in _CLASS_PATTERNS.items()
    }
    return [
        (
            lowered,
            next(
                (
                    char_class
                    for char_class, replacer in replacers.items()
                    if not replacer.normalize_str(lowered)
                ),
                "other",
            ),
        )
        for lowered in normalizers.Lowercase().normalize_str(char)
    ]


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(placeholders)
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_options = ("lstrip", "rstrip", "single_word", "normalized")
    is_supported = (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [pre_tokenizer["type"] for pre_tokenizer in pre_tokenizers]
        == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": _WORD_PATTERN}
        and not (
            pre_tokenizers[1]["add_prefix_space"] or pre_tokenizers[1]["use_regex"]
        )
        and model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    )
    if not is_supported:
        raise ValueError(
            "Only lower-casing byte-level BPE tokenizers that mark the ends of words can be compiled"
        )
