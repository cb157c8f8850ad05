"""Tests that similar sets share a selected signature regardless of how the budget is allocated."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm.pigeonhole import Segments, Similarity


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from([Fraction(3, 10), Fraction(4, 5), Fraction(1)]),
    st.integers(1, 300),
    st.integers(0, 2**32),
)
def test_allocation_and_prefilter_have_no_false_negatives_at_threshold(
    threshold, overlap, seed
):
    rng = np.random.default_rng(seed)
    num_differing = int(overlap / threshold) - overlap
    num_smaller_only = int(rng.integers(num_differing // 2 + 1))
    elements = [f"{seed}-{i}" for i in range(overlap + num_differing)]
    smaller, larger = (
        Segments(Similarity(1, threshold), pa.table({"text": [" ".join(subset)]}))
        for subset in (
            elements[: num_smaller_only + overlap],
            elements[num_smaller_only:],
        )
    )
    for left, right in ((smaller, larger), (larger, smaller)):
        assert left.may_link(~np.isin(left.fingerprints, right.fingerprints)).all()

    is_equal = np.isin(larger.fingerprints, smaller.fingerprints)
    is_near = np.isin(larger.fingerprints, smaller.deletions())
    is_near[larger.holders[np.isin(larger.deletions(), smaller.fingerprints)]] = True
    # Use adversarial costs that bias the allocation against every segment where the two sets match.
    equal, near = larger.allocate(is_equal.astype(int), is_near.astype(int))
    assert (equal & is_equal | near & is_near).any()
