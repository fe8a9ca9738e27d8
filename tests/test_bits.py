"""Bit extraction against plain Python integer arithmetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from evfleet.operators.decode import signal_values
from evfleet.operators.dictionary import fold_dictionary


def python_field(payload: bytes, start: int, width: int, little_endian: bool, signed: bool) -> int:
    bits = [(payload[k // 8] >> (k % 8)) & 1 for k in range(len(payload) * 8)]
    if little_endian:
        value = sum(bits[start + i] << i for i in range(width))
    else:
        pos = (start // 8) * 8 + 7 - (start % 8)
        order = []
        for i in range(width):
            p = pos + i
            order.append((p // 8) * 8 + 7 - (p % 8))
        value = 0
        for k in order:
            value = (value << 1) | bits[k]
    if signed and value >= 1 << (width - 1):
        value -= 1 << width
    return value


@st.composite
def cases(draw):
    length = draw(st.sampled_from([8, 16, 24]))
    payload = draw(st.binary(min_size=length, max_size=length))
    little = draw(st.booleans())
    width = draw(st.integers(1, 64))
    if little:
        start = draw(st.integers(0, length * 8 - width))
    else:
        # Big-endian: the msb position p must leave room for width bits.
        p = draw(st.integers(0, length * 8 - width))
        start = (p // 8) * 8 + 7 - (p % 8)
    return length, payload, start, width, little, draw(st.booleans())


@settings(max_examples=60, deadline=None)
@given(st.lists(cases(), min_size=1, max_size=12))
def test_fields_match_python(spark, batch):
    msgs, sigs, frames, expected = [], [], [], {}
    for i, (length, payload, start, width, little, signed) in enumerate(batch):
        fid = 0x18FF00FE | (i << 8)
        msgs.append((fid, f"M{i}", length))
        sigs.append((fid, "f", start, width, little, signed, 1.0, 0.0, None, None, "", False, None, None))
        frames.append((i, "b", None, fid, length, payload))
        expected[i] = python_field(payload, start, width, little, signed)
    m = spark.createDataFrame(msgs, "frame_id long, message_name string, length int")
    s = spark.createDataFrame(sigs, "frame_id long, signal_name string, start_bit int, width int, little_endian boolean, "
                                    "signed boolean, scale double, offset double, minimum double, maximum double, "
                                    "unit string, is_selector boolean, selector_value int, labels map<bigint,string>")
    f = spark.createDataFrame(frames, "seq long, bus_id string, timestamp timestamp, can_id long, dlc int, data binary")
    got = {r.seq: int(r.raw) for r in signal_values(f, fold_dictionary(m, s)).collect()}
    assert got == expected
