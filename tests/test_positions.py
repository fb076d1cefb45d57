"""Positions remembered as ranges: overlapping files, restarts, and the size of the state."""

import subprocess
import sys
import tempfile

import numpy as np
from pyspark import cloudpickle
from termstream.sources.tables import read_table_stream
from termstream.streaming.positions import first_seen, with_offsets, within

SCHEMA = "topic string, topic_partition int, topic_offset long, value binary"


def test_ranges_by_definition():
    rng = np.random.default_rng(3)
    starts = ends = np.zeros(0, np.int64)
    known = set()
    for _ in range(60):
        offsets = np.unique(rng.integers(0, 300, 9))
        assert within(starts, ends, offsets).tolist() == [int(o) in known for o in offsets]
        new = offsets[~within(starts, ends, offsets)]
        starts, ends = with_offsets(starts, ends, new)
        known |= set(new.tolist())
        assert {o for s, e in zip(starts, ends) for o in range(s, e)} == known
        assert (starts[1:] > ends[:-1]).all()


def test_workers_need_not_have_the_package():
    """The state function loads in a Python process that can't import this library."""
    load = "import sys; from pyspark import cloudpickle; cloudpickle.loads(sys.stdin.buffer.read()); assert 'termstream' not in sys.modules"
    subprocess.run([sys.executable, "-I", "-c", load], input=cloudpickle.dumps(first_seen), check=True)
