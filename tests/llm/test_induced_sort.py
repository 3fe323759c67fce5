"""Tests for suffix sorting and the radix queue against the stdlib, with and without spilling."""

import heapq
import random
from os.path import commonprefix

import numpy as np
import pytest

from shelfpulse.llm.induced_sort import PaddedText, sorted_suffixes
from shelfpulse.llm.spill import RadixQueue, SpillArea


def fibonacci_word(length: int) -> bytes:
    previous, current = b"b", b"a"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


TEXTS = {
    "empty": b"",
    "one byte": b"x",
    "rising": bytes(range(200)),
    "falling": bytes(range(255, 50, -1)),
    "banana": b"bananabandana",
    "zeros": b"\0" * 300,
    "runs": b"b" + b"a" * 500 + b"c" + b"a" * 470 + b"b" + b"z" * 333 + b"a",
    "periodic": b"abcab" * 150,
    "fibonacci": fibonacci_word(700),
    "two letters": bytes(random.Random(1).choices(b"ab", k=900)),
    "any byte, twice": 2 * random.Random(2).randbytes(450),
}


def assert_suffixes_sorted(content: bytes, depth: int, spill_area: SpillArea) -> None:
    text = PaddedText(np.frombuffer(content + bytes(depth + 1), np.uint8), 256, depth)
    positions, lcp_lengths = np.hstack(
        [np.empty((2, 0), int), *sorted_suffixes(text, spill_area)]
    ).tolist()
    prefixes = [content[start : start + depth] for start in positions]
    assert sorted(positions) == list(range(len(content)))
    assert prefixes == sorted(prefixes, reverse=True)
    assert lcp_lengths == [
        len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


@pytest.mark.parametrize("name", TEXTS)
@pytest.mark.parametrize(
    "memory_bytes, depth", [(1 << 26, 50), (1 << 26, 3), (1 << 11, 50)]
)
def test_suffix_and_lcp_arrays_match_builtin_sort(name, memory_bytes, depth, tmp_path):
    with SpillArea(tmp_path.as_uri(), memory_bytes) as spill_area:
        assert_suffixes_sorted(TEXTS[name], depth, spill_area)


def test_input_larger_than_memory_spills_to_disk_and_cleans_up(tmp_path):
    rng = random.Random(3)
    words = [bytes(rng.choices(b"abcdef", k=rng.randint(1, 6))) for _ in range(300)]
    content = 2 * b" ".join(rng.choices(words, k=1500))
    with SpillArea(tmp_path.as_uri(), len(content) // 2) as spill_area:
        spill_area.block_items = 256
        assert_suffixes_sorted(content, 50, spill_area)
        assert spill_area.spilled_bytes > 10 * len(content)
    assert not list(tmp_path.iterdir())


def test_radix_queue_pops_by_key_then_insertion_order(tmp_path):
    rng = random.Random(4)
    heap = []
    popped = []
    expected = []
    with SpillArea(tmp_path.as_uri(), 1 << 10) as spill_area:
        queue = RadixQueue(spill_area, 1 << 20)
        sequence_numbers = iter(range(10**6))

        def push(min_key: int, count: int) -> None:
            deltas = rng.choices([0, 0, 1, 7, 300, 5000], k=count)
            items = [(min_key + delta, next(sequence_numbers)) for delta in deltas]
            queue.push(np.array(items).T)
            for item in items:
                heapq.heappush(heap, item)

        push(0, 400)
        while (head := queue.peek()).size:
            popped.append(tuple(head[:, 0]))
            expected.append(heapq.heappop(heap))
            queue.drop(1)
            if len(popped) < 600:
                push(popped[-1][0], 1)
    assert popped == expected and not heap
