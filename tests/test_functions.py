"""Edge-case tests for the column expressions."""

import csv
import io
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size, struct

from mastbook.functions import dump_format, paths, radio
from mastbook.schemas import CELL_TABLE_SCHEMAS, UMTS


@pytest.fixture(scope="module")
def applied(spark):
    def evaluate(expression, values):
        df = spark.createDataFrame(pa.table({"x": list(values)})).select(
            "x", expression
        )
        return dict(df.collect())

    return evaluate


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        pytest.param(
            lambda x: paths.path_number(x, "MRBTS"),
            {
                "PLMN/MRBTS-0310/LNCEL-12": "0310",
                "MRBTS-old/MRBTS-7/MRBTS-8": "7",
                "XMRBTS-12a": "12",
                "mrbts-1": None,
                "MRBTS-٣٤": None,
                "": None,
                None: None,
            },
            id="path_number",
        ),
        pytest.param(
            lambda x: struct(
                paths.count_segments(x),
                paths.extract_top_segment(x),
                paths.extract_object_class(x),
            ),
            {
                "P-P/MRBTS-1/LNCEL_FDD-0-1": (3, "MRBTS-1", "LNCEL_FDD"),
                "é//": (3, "", ""),
                "": (1, None, ""),
                None: (None, None, None),
            },
            id="segments",
        ),
        pytest.param(
            lambda x: paths.ancestor_paths(x),
            {"a/b/c": ["a", "a/b"], "/a/": ["", "/a"], "a": []},
            id="ancestor_paths",
        ),
        pytest.param(
            lambda x: radio.layer_of(x),
            {
                **{
                    1: "L2100",
                    10: "L2100",
                    11: "L1900",
                    70: "L600",
                    100: "NA5",
                    110: "L2100-2",
                },
                **dict.fromkeys([0, -1, 111, 2**63 - 1, None]),
            },
            id="layer_of",
        ),
        pytest.param(
            lambda x: radio.site_of(x),
            {
                "xAB01234C_1": "AB01234C",
                "𝐋𝐊B01234C1": "𝐊B01234C",
                "ab": "b",
                "": "",
                None: None,
            },
            id="site_of",
        ),
        pytest.param(
            lambda x: radio.carrier_text(lit(675), x),
            {
                100: "675/10",
                14: "675/1.4",
                -5: "675/-0.5",
                2**31 - 1: "675/214748364.7",
                None: None,
            },
            id="carrier_text",
        ),
        pytest.param(
            lambda x: radio.antenna_text(x, 2 - x),
            {0: "2RX", 1: "1TX1RX", 2: "2TX"},
            id="antenna_text",
        ),
        pytest.param(
            lambda x: radio.is_usable_ipv4(x),
            {
                **dict.fromkeys(["10.0.0.1", "255.255.255.255", "0.0.0.1"], True),
                **dict.fromkeys(["0.0.0.0", "10.0.0.256", "10.0.00.1", "1.1.1"], False),
                "10.0.0.1\n": False,
            },
            id="is_usable_ipv4",
        ),
        pytest.param(
            lambda x: dump_format.date_in_name(x),
            {
                "2018-2-7_x": date(2018, 2, 7),
                "2016-02-29": date(2016, 2, 29),
                **dict.fromkeys(["2018-02-29", "2018-13-40", "2018-01-011", "18-1-1"]),
                "x2018-01-01": None,
            },
            id="date_in_name",
        ),
    ],
)
def test_expression(applied, expression, cases):
    assert applied(expression(col("x")), cases) == cases


def test_line_gets_first_matching_reject_reason(applied):
    # The malformed lines are synthetic test data.
    cases = {
        '0,1,S,"a,""b""",-1.0,"2",,x,y,z,\\': None,
        ",,,,,,,,,,": None,
        "": "blank",
        'a"b': "quoting",
        '0,1,S,"n"x,1,2,3,x,y,z,ip': "quoting",
        '0,1,S, "n",1,2,3,x,y,z,ip': "quoting",
        '0,1,S,"n\\"",1,2,3,x,y,z,ip': "quoting",
        " ": "field_count",
        "0,1,S,n,n/a,2,3,x,y,z,ip,": "field_count",
        "0,1,S,n,1.00,2,3,x,y,z,ip": "number",
        "0,1,S,n,1,2,3\n,x,y,z,ip": "number",
        f"0,1,S,n,1,{'9' * 19},3,x,y,z,ip": "number",
        dump_format.build_header_line(UMTS): "number",
    }
    reject_reason = dump_format.get_reject_reason(
        UMTS, col("x"), dump_format.split_fields(col("x"))
    )
    assert applied(reject_reason, cases) == cases


def test_long_lines_are_parsed_without_truncation(applied):
    name = 'a",' * 200_000
    long_field = '0,1,S,"' + name.replace('"', '""') + '",1,2,3,x,y,z,ip'
    many_fields = '"",' * 200_000
    fields = dump_format.split_fields(col("x"))
    parsed = struct(size(fields), dump_format.parse_field(UMTS, "co_name", fields))
    expected = {long_field: (11, name), many_fields: (200_001, None)}
    assert applied(parsed, expected) == expected


_TEXT = st.none() | st.text('a ,"\\é\t.0', min_size=1, max_size=6)
_NUMBER = st.none() | st.integers(1 - 10**18, 10**18 - 1)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.tuples(*[_TEXT] * 3, *[_NUMBER] * 3, *[_TEXT] * 4), min_size=10
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_standard_csv_writer_output_round_trips(applied, records, quoting):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow([0, *record])
        return buffer.getvalue()

    fields = dump_format.split_fields(col("x"))
    parsed_columns = [
        dump_format.parse_field(UMTS, name, fields)
        for name in CELL_TABLE_SCHEMAS[UMTS].names
    ]
    expected = {to_csv_line(record): record for record in records}
    assert applied(struct(*parsed_columns), expected) == expected
