"""An exact containment join between token sets and a fixed collection of templates.

Token ids are assigned in ascending order of frequency. Candidates are pruned with the filters from
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), which produce no
false negatives:

- prefix filter: the set must contain a token from the template's prefix (its rarest tokens);
- length filter: the set must be at least as large as the required overlap;
- positional filter: from that token onward, the set must have enough tokens to reach the overlap.
"""

import math
from collections.abc import Collection, Sequence
from fractions import Fraction

import numpy as np

from shoptrail.llm.arrays import (
    distinct,
    list_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)


class ContainmentIndex:
    """An inverted index from prefix tokens to templates.

    A set matches a template if it contains at least a ``threshold`` fraction of its tokens.
    """

    def __init__(self, templates: Sequence[Collection[int]], threshold: Fraction):
        self._sizes = np.array([len(tokens) for tokens in templates], np.int64)
        self._offsets = sizes_to_offsets(self._sizes)
        self._tokens = np.array(
            [token for tokens in templates for token in sorted(tokens)], np.int64
        )
        self._needed = np.array(
            [math.ceil(threshold * len(tokens)) for tokens in templates], np.int64
        )
        template_ids = parent_indices(self._sizes)
        in_prefix = (
            concat_ranges(0, self._sizes) <= (self._sizes - self._needed)[template_ids]
        )
        token_order = np.argsort(self._tokens[in_prefix])
        self._prefix_tokens = self._tokens[in_prefix][token_order]
        self._prefix_templates = template_ids[in_prefix][token_order]

    def join(self, set_ids: np.ndarray, tokens: np.ndarray) -> tuple:
        """Return the set id, template id and containment score of each match.

        The inputs are parallel arrays of (set id, token) pairs.
        """
        entries = distinct(set_ids << 32 | tokens)
        set_ids, template_ids = np.divmod(self._candidates(entries), 1 << 32)
        sizes = self._sizes[template_ids]
        probe_keys = self._tokens[concat_ranges(self._offsets[template_ids], sizes)]
        probe_keys |= np.repeat(set_ids, sizes) << 32
        is_present = (
            entries.take(np.searchsorted(entries, probe_keys), mode="clip")
            == probe_keys
        )
        overlaps = list_sums(is_present, sizes_to_offsets(sizes))
        is_match = overlaps >= self._needed[template_ids]
        return set_ids[is_match], template_ids[is_match], (overlaps / sizes)[is_match]

    def _candidates(self, entries: np.ndarray) -> np.ndarray:
        set_ids, tokens = np.divmod(entries, 1 << 32)
        sizes = np.bincount(set_ids)
        starts = np.searchsorted(self._prefix_tokens, tokens)
        counts = np.searchsorted(self._prefix_tokens, tokens, "right") - starts
        entry_idx = parent_indices(counts)
        template_ids = self._prefix_templates[concat_ranges(starts, counts)]
        length_mask = sizes[set_ids[entry_idx]] >= self._needed[template_ids]
        entry_idx = entry_idx[length_mask]
        template_ids = template_ids[length_mask]
        position_mask = (
            sizes_to_offsets(sizes)[set_ids[entry_idx] + 1] - entry_idx
            >= self._needed[template_ids]
        )
        return distinct(
            set_ids[entry_idx[position_mask]] << 32 | template_ids[position_mask]
        )
