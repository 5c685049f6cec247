"""Checks of FASTQ records on made-up files."""

from methylframe.operators import intake


def test_broken_records_are_told_and_set_apart(spark):
    sheet = spark.createDataFrame([("S", "D", "a1", "a2"), ("S", "D", "a1", "a2"), ("T", "D", "b1", None), ("U", "D", "c1", "c2")], "barcode string, dataset string, file1 string, file2 string")
    rows = [("a1", 1, "@x/1", "AC", "II"), ("a1", 2, "@y/1", "AC", "I"), ("a1", 3, "@x/1", "AC", "II"), ("a1", 4, "@z/1", "AC", "II"),
            ("a2", 1, "@x/2", "AC", "II"), ("a2", 2, "@y/2", "AC", "II"), ("b1", 1, "@x", "A", "I"), ("c1", 1, "@q", "A", "I"), ("other", 1, "@x", "A", "")]
    records = spark.createDataFrame(rows, "file_name string, record_no long, header string, seq string, qual string")
    checked = intake.checked_records(records, sheet)
    assert {tuple(r) for r in intake.intake_report(checked, sheet).collect()} == {
        ("a1", "length_mismatch", 1, 2), ("a1", "repeated_name", 1, 3), ("a1", "no_mate", 1, 4), ("c1", "no_mate", 1, 1), ("c2", "no_records", 0, None)}
    sound = intake.sound_records(checked, sheet)
    assert {(r.file_name, r.record_no) for r in sound.collect()} == {("a1", 1), ("a2", 1), ("b1", 1)} and set(sound.columns) == set(records.columns)
