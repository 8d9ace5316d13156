import io
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerloom.sources.envelopes import own_span, read_envelopes, iter_split_values
from tests.support import assert_same_rows, collect_rows

# Synthetic strings built from the characters used to detect the start of an envelope.
JSON_SYNTAX_TEXT = st.text('{}[]",:\\ \naé\ufeff', max_size=12)
JSON_VALUES = st.recursive(
    JSON_SYNTAX_TEXT | st.integers(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(JSON_SYNTAX_TEXT, inner, max_size=3),
    max_leaves=8,
)
ENVELOPES = st.builds(
    json.dumps,
    st.fixed_dictionaries({"Records": st.lists(JSON_VALUES, max_size=3)}),
    indent=st.sampled_from([None, 0, 2]),
    ensure_ascii=st.booleans(),
)


def make_envelope(*bodies, **json_options):
    return json.dumps(
        {"Records": [{"messageId": "m", "body": body} for body in bodies]},
        **json_options,
    )


def find_spans(content, range_bytes):
    file, size = io.BytesIO(content), len(content)
    ranges = [
        (start, min(start + range_bytes, size))
        for start in range(0, size or 1, range_bytes)
    ]
    return list(
        filter(None, (own_span(file, *byte_range, size) for byte_range in ranges))
    )


def read_values_by_range(content, range_bytes):
    return [
        (start + offset, text)
        for start, end in find_spans(content, range_bytes)
        for offset, text in iter_split_values(content[start:end])
    ]


@given(
    st.lists(ENVELOPES, min_size=1, max_size=5),
    st.sampled_from(["", " ", "\r\n", "\n\ufeff"]),
    st.integers(1, 80),
)
def test_valid_envelopes_round_trip_for_any_range_size(
    envelopes, separator, range_bytes
):
    content = (separator + separator.join(envelopes) + separator).encode()
    assert [text for _, text in read_values_by_range(content, range_bytes)] == envelopes
    assert len(find_spans(content, 1)) == len(envelopes)


@given(
    st.lists(
        (ENVELOPES | JSON_SYNTAX_TEXT).map(str.encode) | st.binary(max_size=4),
        max_size=8,
    ),
    st.integers(1, 80),
)
def test_malformed_files_parse_identically_for_any_range_size(parts, range_bytes):
    content = b"".join(parts)
    assert read_values_by_range(content, range_bytes) == list(
        iter_split_values(content)
    )


def test_truncated_envelope_does_not_affect_later_envelopes():
    texts = [
        make_envelope("1"),
        make_envelope("cut short")[:-6],
        make_envelope("2"),
        make_envelope("3"),
    ]
    assert [text for _, text in iter_split_values("\n".join(texts).encode())] == texts


@pytest.mark.parametrize("gap", ["", "\n"])
def test_split_exceeds_range_size_by_at_most_one_envelope(gap):
    content = gap.join(
        make_envelope(f"{number:05d}") for number in range(5_000)
    ).encode()
    max_split_bytes = max(end - start for start, end in find_spans(content, 10_000))
    assert max_split_bytes <= 10_000 + len(gap + make_envelope("00000"))


def test_deliveries_are_independent_of_range_size(spark, tmp_path):
    batches = [
        [f"{number}é", '}{"Records": []}', "x" * number] for number in range(300)
    ]
    batches[100] = ["longer than a search reads at once " * 5_000]
    batches[200] = []
    texts = [
        make_envelope(*bodies, indent=i % 3 or None) for i, bodies in enumerate(batches)
    ]
    (tmp_path / "long.json").write_text("".join(texts))

    unsplit_rows = collect_rows(
        read_envelopes(spark, str(tmp_path)).orderBy("delivery_id")
    )
    assert [row["body"] for row in unsplit_rows] == [
        body for bodies in batches for body in bodies
    ]
    assert len({row["delivery_id"] for row in unsplit_rows}) == len(unsplit_rows)
    assert_same_rows(
        read_envelopes(spark, str(tmp_path), range_bytes=700), unsplit_rows
    )
