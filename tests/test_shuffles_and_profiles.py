"""Check permutation screens and profile neighbours against pure Python on synthetic reports."""

import hashlib
import math
import random
import subprocess
import sys
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark import cloudpickle

from signalmine.functions.sparse_cosine import best_in_tile
from signalmine.schemas import BASKETS


def recount_after_shuffle(baskets, permutation_id):
    """Recompute (actual, expected) for each triple after permuting reactions within strata."""
    strata = defaultdict(list)
    totals = defaultdict(lambda: [0, 0.0])
    for isr, *stratum, drugs, codes in sorted(baskets):
        strata[tuple(stratum)].append((isr, drugs, codes))

    def sort_key(report):
        return (
            hashlib.md5(f"{permutation_id}${report[0]}".encode()).hexdigest()
            if permutation_id
            else ""
        )

    for reports in strata.values():
        permuted = [
            (report[1], donor[2])
            for report, donor in zip(reports, sorted(reports, key=sort_key))
        ]
        item_counts = Counter(
            item for drugs, codes in permuted for item in drugs + codes
        )
        cell_counts = Counter(
            (*pair, code)
            for drugs, codes in permuted
            for pair in combinations(drugs, 2)
            for code in codes
        )
        for triple, count in cell_counts.items():
            totals[triple][0] += count
            totals[triple][1] += (
                math.prod(item_counts[item] for item in triple) / len(reports) ** 2
            )
    return totals


def test_tile_kernel_unpickles_without_signalmine_installed():
    script = "import pickle, sys; sys.modules['signalmine'] = None; pickle.load(sys.stdin.buffer)"
    pickled_kernel = cloudpickle.dumps(best_in_tile)
    subprocess.run([sys.executable, "-c", script], input=pickled_kernel, check=True)
