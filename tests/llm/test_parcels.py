import numpy as np
import pyarrow as pa
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tacholab.llm.kernels.arrays import lengths_to_offsets
from tacholab.llm.kernels.parcels import packed, unpacked

PARTS = st.sampled_from([zstandard.FRAME_HEADER, b"\x00" * 400]) | st.binary(
    min_size=4, max_size=4
)


@settings(deadline=None)
@given(
    st.lists(st.lists(PARTS, max_size=4).map(b"".join), max_size=6), st.integers(0, 6)
)
def test_pack_unpack_round_trips_arbitrary_segments(segments, split_index):
    values = np.frombuffer(b"".join(segments), np.uint32)
    counts = [len(segment) // 4 for segment in segments]
    blobs = packed(values, lengths_to_offsets(counts))
    actual_values, actual_counts = unpacked(
        pa.chunked_array([blobs[:split_index], blobs[split_index:]]), np.uint32
    )
    assert (actual_values.tolist(), actual_counts.tolist()) == (values.tolist(), counts)


def test_only_long_segments_are_compressed():
    short_blob, long_blob = packed(
        np.ones(1001, np.uint32), np.array([0, 1, 1001])
    ).to_pylist()
    assert len(short_blob) == 4 and len(long_blob) < 100
