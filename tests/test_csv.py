"""Typed text files; the lines are made up for the test."""

import pytest

from equitab.sources.csv import scan_csv, value_counts


def write(tmp_path, lines):
    (tmp_path / "part.csv").write_text("\n".join(['id;age;gender;height;weight;ap_hi;ap_lo;cholesterol;gluc;smoke;alco;active;cardio', *lines]) + "\n")
    return str(tmp_path)


def test_numbers_and_missing_fields(spark, tmp_path):
    df = scan_csv(spark, write(tmp_path, ["7;20000;1;170;70.5;120;80;1;1;0;0;1;0", "8;20001;2;160;;110;70;1;1;0;0;1;1"]), "cardio_exams")
    assert [(r.id, r.weight) for r in df.orderBy("id").collect()] == [(7, 70.5), (8, None)]
    counts = {(r.column_name, r.text_value, r.number_value): r.n_rows for r in value_counts(df, "cardio_exams").collect()}
    assert counts["weight", None, None] == 1 and counts["gluc", None, 1.0] == 2 and not any(c == "id" for c, _, _ in counts)


def test_a_field_of_another_type_stops_the_job(spark, tmp_path):
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_csv(spark, write(tmp_path, ["x;20000;1;170;70.5;120;80;1;1;0;0;1;0"]), "cardio_exams").collect()


def test_quoted_text(spark, tmp_path):
    text = 'age;job;marital;education;default;balance;housing;loan;contact;day;month;duration;campaign;pdays;previous;poutcome;y\n30;"a;""b""\nc";"";;"0";1;" x ";"no";"c";1;"m";1;1;-1;0;"p";"yes"\n'
    (tmp_path / "bank").mkdir()
    (tmp_path / "bank" / "f.csv").write_text(text)
    row = scan_csv(spark, str(tmp_path / "bank"), "bank_full").collect()
    assert len(row) == 1 and (row[0].job, row[0].marital, row[0].education, row[0].default, row[0].housing) == ('a;"b"\nc', "", None, "0", " x ")
