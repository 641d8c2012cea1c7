"""CSV feed readers: declared types by position, bad fields to NULL."""

from __future__ import annotations

from crashlens.operators.relations import unit_damages
from crashlens.plans.report_job import check_feeds
from crashlens.sources import (
    PERSONS_SCHEMA,
    UNITS_SCHEMA,
    read_damages_csv,
    read_persons_csv,
    read_units_csv,
)
from tests.helpers import persons_df, units_df


def _person_line(**overrides):
    values = {f.name: "" for f in PERSONS_SCHEMA.fields}
    values.update(crash_id="10000000001", unit_nbr="1", prsn_nbr="1",
                  prsn_gndr_id="MALE", prsn_injry_sev_id="KILLED",
                  drvr_lic_state_id="NA", prsn_bac_test_rslt="0.08")
    values.update(overrides)
    return ",".join(values[f.name] for f in PERSONS_SCHEMA.fields)


def test_persons_bad_fields_become_null_and_rows_survive(spark, tmp_path):
    # Made-up feed lines with deliberately malformed fields.
    # Header names differ from the schema on purpose: columns bind by position.
    header = ",".join(f"col{i}" for i in range(len(PERSONS_SCHEMA.fields)))
    lines = [header,
             _person_line(unit_nbr="NA"),
             _person_line(drvr_zip="75001-1234"),
             _person_line(drvr_zip="01234", prsn_ethnicity_id='"GROUP, A"'),
             _person_line(prsn_type_id='""')]
    path = tmp_path / "persons.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = read_persons_csv(spark, str(path)).collect()
    assert len(rows) == 4
    assert [f.name for f in read_persons_csv(spark, str(path)).schema.fields] == \
        [f.name for f in PERSONS_SCHEMA.fields]
    assert rows[0]["unit_nbr"] is None and rows[0]["prsn_gndr_id"] == "MALE"
    assert rows[1]["drvr_zip"] is None and rows[1]["crash_id"] == 10000000001
    assert rows[2]["drvr_zip"] == 1234
    assert rows[2]["prsn_ethnicity_id"] == "GROUP, A"
    assert rows[0]["drvr_lic_state_id"] == "NA"
    assert rows[3]["prsn_type_id"] == "" and rows[0]["prsn_type_id"] is None
    assert rows[0]["prsn_bac_test_rslt"] == 0.08


def test_units_schema_width(spark, tmp_path):
    header = ",".join(f.name.upper() for f in UNITS_SCHEMA.fields)
    line = ",".join(["10000000002", "2"] + [""] * (len(UNITS_SCHEMA.fields) - 2))
    path = tmp_path / "units.csv"
    path.write_text(header + "\n" + line + "\n", encoding="utf-8")
    df = read_units_csv(spark, str(path))
    assert len(df.columns) == 37
    row = df.collect()[0]
    assert row["crash_id"] == 10000000002 and row["unit_nbr"] == 2
    assert row["veh_make_id"] is None


def test_damages_text_columns_from_header(spark, tmp_path):
    # Made-up damages lines: padded, empty and missing crash numbers.
    path = tmp_path / "damages.csv"
    path.write_text('Crash_ID,DAMAGED_PROPERTY,County\n" 0012",FENCE,1\n'
                    ',"WALL, BRICK",\n"",NONE,2\n', encoding="utf-8")
    df = read_damages_csv(spark, str(path))
    assert df.columns == ["Crash_ID", "DAMAGED_PROPERTY", "County"]
    assert all(t == "string" for _, t in df.dtypes)
    assert [tuple(r) for r in df.collect()] == [
        (" 0012", "FENCE", "1"), (None, "WALL, BRICK", None), ("", "NONE", "2")]
    units = units_df(spark, [{"crash_id": 12, "unit_nbr": 1}])
    assert [row["damaged_property"] for row in unit_damages(units, df).collect()] == ["FENCE"]
    check_feeds(persons_df(spark, []), units, df)


def test_quoted_line_breaks_need_multi_line(spark, tmp_path):
    path = tmp_path / "damages.csv"
    path.write_text('crash_id,damaged_property\n12,"FENCE\nAND GATE"\n13,WALL\n',
                    encoding="utf-8")
    rows = [tuple(r) for r in read_damages_csv(spark, str(path), multi_line=True).collect()]
    assert rows == [("12", "FENCE\nAND GATE"), ("13", "WALL")]
