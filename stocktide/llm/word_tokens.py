"""Batch-encode texts with a `tokenizers` tokenizer, deduplicating words first when that yields identical token IDs."""

import unicodedata
from collections.abc import Iterable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stocktide.llm.batches import lengths_to_offsets

REMEMBERED_STEMS = 1 << 20
_MAX_CACHED_WORD_LENGTH = 40
_TRAILING_PUNCTUATION = ".,;:!?"

# End of the Latin, Greek and Cyrillic blocks. No two of their letters compose into a single character.
_ALPHABET_CODE_POINT_LIMIT = 0x530

# Synthetic text used to check whether a tokenizer encodes each word independently.
_PROBE_TEXT = "The cat's  Straße,\tÉté...\nΟΣ 漢字 é ́x 1 a-b. No! \r\n\vend\f"


class TextEncoder:
    """Encoder that produces the same IDs as tokenizing each full text, without special tokens.

    A lowercasing tokenizer that discards whitespace encodes each word independently, so IDs can be cached. Most words
    are an alphabetic stem plus at most one trailing punctuation mark. Stems are normalized with a per-character lookup
    table, so only the tokenizer's model has to run, once per stem, which is many times faster. Other tokenizers fall
    back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = _spellings(self._tokenizer)
        letters = "".join(map(chr, self._spellings))
        self._plain_word = rf"\A[{letters}]+[{_TRAILING_PUNCTUATION}]?\z"
        self._mark_ids = _to_list_array(
            map(self._whole_ids, [*_TRAILING_PUNCTUATION, ""])
        )
        self._stems = pa.array([], pa.string())
        self._stem_ids = _to_list_array([])
        self.by_word = ascii_letters.translate(
            self._spellings
        ) == ascii_letters.lower() and (
            self._encode_words(pa.array([_PROBE_TEXT])).to_pylist()
            == [self._whole_ids(_PROBE_TEXT)]
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token IDs for each text. `texts` must not contain nulls."""
        if self.by_word:
            return self._encode_words(texts.cast(pa.string()))
        return _to_list_array(self._whole_ids(text.as_py()) for text in texts)

    def _encode_words(self, texts: pa.Array) -> pa.LargeListArray:
        words_per_text = pc.ascii_split_whitespace(texts)
        words = words_per_text.flatten().dictionary_encode()
        ids_per_word = self._ids_of_words(words.dictionary).take(words.indices)
        return _concat_lists(
            ids_per_word, lengths_to_offsets(words_per_text.value_lengths().to_numpy())
        )

    def _ids_of_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode each word in two parts: its stem (or the full word if not cacheable) and optional punctuation."""
        is_short = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_LENGTH)
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(words, self._plain_word)
        ).to_numpy(zero_copy_only=False)
        plain_words = words.filter(is_plain)
        other_words = words.filter(~is_plain)
        punct_indices = pc.index_in(
            pc.utf8_slice_codeunits(plain_words, -1),
            pa.array(list(_TRAILING_PUNCTUATION)),
        )
        part_indices = np.full((len(words), 2), len(_TRAILING_PUNCTUATION))
        part_indices[is_plain, 1] = punct_indices.fill_null(
            len(_TRAILING_PUNCTUATION)
        ).to_numpy()
        part_indices[np.argsort(~is_plain, kind="stable"), 0] = len(
            self._mark_ids
        ) + np.arange(len(words))
        stem_ids = self._ids_of_stems(
            pc.ascii_lower(pc.ascii_rtrim(plain_words, _TRAILING_PUNCTUATION))
        )
        ids = pa.concat_arrays(
            [
                self._mark_ids,
                stem_ids,
                _to_list_array(map(self._whole_ids, other_words.to_pylist())),
            ]
        )
        return _concat_lists(
            ids.take(part_indices.ravel()), np.arange(len(words) + 1) * 2
        )

    def _ids_of_stems(self, stems: pa.Array) -> pa.LargeListArray:
        dict_encoded = stems.dictionary_encode()
        hits = pc.index_in(self._stems, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._stems) + np.arange(len(misses))
        normalized = (
            stem if stem.isascii() else stem.translate(self._spellings)
            for stem in misses.to_pylist()
        )
        new_ids = _to_list_array(
            [t.id for t in tokens]
            for tokens in map(self._tokenizer.model.tokenize, normalized)
        )
        ids = pa.concat_arrays([self._stem_ids, new_ids])
        self._stems, self._stem_ids = (
            pa.concat_arrays([self._stems, misses])[:REMEMBERED_STEMS],
            ids[:REMEMBERED_STEMS],
        )
        return ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _whole_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to the normalized form the model receives, excluding letters that split a word."""
    added = tokenizer.get_added_tokens_decoder().values()
    if None in (tokenizer.normalizer, tokenizer.pre_tokenizer) or any(
        token.content[:1].isalpha() for token in added
    ):
        return {}
    chars = (
        char
        for char in map(chr, range(_ALPHABET_CODE_POINT_LIMIT))
        if unicodedata.is_normalized("NFKC", char)
    )
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    pre_tokenized = {
        char: pre_tokenize(normalize(f"a{char}a")) for char in chars if char.isalpha()
    }
    return {
        ord(char): parts[0][0][1:-1]
        for char, parts in pre_tokenized.items()
        if len(parts) == 1
    }


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.LargeListArray:
    flat_ids, offsets = [], [0]
    for ids in id_lists:
        flat_ids += ids
        offsets.append(len(flat_ids))
    return pa.LargeListArray.from_arrays(
        pa.array(offsets, pa.int64()), pa.array(flat_ids, pa.uint32())
    )


def _concat_lists(
    lists: pa.LargeListArray, group_offsets: np.ndarray
) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive `group_offsets`."""
    return pa.LargeListArray.from_arrays(
        lists.offsets.to_numpy()[group_offsets], lists.values
    )
