"""Raw file readers on small files the test writes."""

import os

from lograft.sources.files import read_delimited, read_whole_files


def test_read_delimited_types_fields_and_rejects(spark, scratch):
    # Made-up people records, one per line, with a short line and a bad number.
    with open(os.path.join(scratch, "people.txt"), "w") as fh:
        fh.write("1\tann\t31\n2\tbob\t\n3\tcy\n4\tdee\tforty\n5\teve\t27\textra\n")
    rows = read_delimited(spark, scratch, "id int, name string, age int").orderBy("value").collect()
    got = [(r.id, r.name, r.age, r.reason) for r in rows]
    assert got == [(1, "ann", 31, None), (2, "bob", None, "too_few_fields"), (3, "cy", None, "too_few_fields"),
                   (4, "dee", None, "bad_value"), (5, "eve", 27, None)]


def test_read_whole_files(spark, scratch):
    os.makedirs(os.path.join(scratch, "a", "b"))
    for name, text in [("a/one.log", "x\ny\n"), ("a/b/two.log", "z\n"), ("a/skip.txt", "no")]:
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    rows = sorted((os.path.basename(r.path), r.length) for r in read_whole_files(spark, scratch, "*.log").collect())
    assert rows == [("one.log", 4), ("two.log", 2)]
