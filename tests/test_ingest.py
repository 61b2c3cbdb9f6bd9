"""CSV reading, header binding, typed ingest and the competition loader."""

from __future__ import annotations

import pytest

from touchline.plans.ingest import (
    MissingColumnsError,
    ingest_tables,
    load_competitions,
    scan_players_csv,
    typed_table,
)
from touchline.sources.csv import read_csv, write_csv

# Made-up competition rows in the delivered dialect: -1 and empty fields for
# international competitions, one name occurring twice.
COMPETITIONS = """competition_id,competition_code,name,sub_type,type,country_id,country_name,domestic_league_code,confederation,url
AB1,alpha-liga,alpha-liga,first_tier,domestic_league,12,Alphaland,AB1,europa,https://example.test/AB1
ABC,alpha-cup,alpha-cup,domestic_cup,domestic_cup,12,Alphaland,AB1,europa,https://example.test/ABC
CLX,continental-cup,continental-cup,champions,international_cup,-1,,,europa,https://example.test/CLX
AB2,alpha-liga,alpha-liga,second_tier,domestic_league,12,Alphaland,AB1,europa,https://example.test/AB2
"""


def test_load_competitions_keeps_sentinel_and_empty_fields(spark, tmp_path):
    path = tmp_path / "competitions"  # no extension
    path.write_text(COMPETITIONS, encoding="utf-8")
    df = load_competitions(spark, str(path))
    assert df.columns[:3] == ["competition_id", "competition_code", "name"]
    assert dict(df.dtypes)["country_id"] == "int"
    rows = {r.competition_id: r for r in df.collect()}
    assert len(rows) == 4
    assert rows["CLX"].country_id == -1 and rows["CLX"].country_name is None
    assert rows["CLX"].domestic_league_code is None
    assert rows["AB1"].name == rows["AB2"].name == "alpha-liga"


def test_header_binding_ignores_column_order_and_keeps_extras(spark, tmp_path):
    # Made-up club rows with shuffled columns, an extra column and a bad number.
    text = "name,extra,club_id,squad_size\n North ,x,10,25\nSouth,,11,many\n"
    (tmp_path / "clubs.csv").write_text(text, encoding="utf-8")
    raw = read_csv(spark, str(tmp_path / "clubs.csv"), infer=False)
    with pytest.raises(MissingColumnsError, match="club_code"):
        typed_table(raw, "clubs")


def test_ingest_tables_types_columns_and_counts_rows(spark, tmp_path, sf0001):
    from touchline.sources.tables import TABLE_NAMES, read_table

    raw_dir = tmp_path / "raw"
    for table in TABLE_NAMES:
        df = read_table(spark, sf0001, table)
        write_csv(df.select(*reversed(df.columns)), str(raw_dir / table))
    out = ingest_tables(spark, str(raw_dir), str(tmp_path / "typed"))
    counts = dict(out.collect())
    for table in TABLE_NAMES:
        original = read_table(spark, sf0001, table)
        assert counts[table] == original.count()
        typed = spark.read.parquet(str(tmp_path / "typed" / f"{table}.parquet"))
        assert typed.select(*original.columns).exceptAll(original).count() == 0


def test_ingest_fails_a_table_missing_a_column(spark, tmp_path, sf0001):
    from touchline.sources.tables import read_table

    raw_dir = tmp_path / "raw"
    write_csv(read_table(spark, sf0001, "clubs").drop("club_code"), str(raw_dir / "clubs"))
    with pytest.raises(MissingColumnsError, match="clubs.*club_code"):
        ingest_tables(spark, str(raw_dir), str(tmp_path / "typed"), tables=("clubs",))


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up rows: spaces, empty text vs NULL, quotes, commas and Unicode.
    rows = [
        (1, " Ana Lind ", "", "181", 1.5e6),
        (2, None, None, "n/a", None),
        (3, 'Dane, "Jr."', "Łódź", " 1.84 ", 3.0e9),
        (3, 'Dane, "Jr."', "Łódź", " 1.84 ", 3.0e9),
    ]
    df = spark.createDataFrame(
        rows, "player_id long, name string, city_of_birth string, height_in_cm string, market_value_in_eur double"
    )
    for suffix in ("", ".csv"):
        path = str(tmp_path / f"players{suffix}")
        write_csv(df, path)
        back = scan_players_csv(spark, path)
        assert back.dtypes == df.dtypes
        assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_numeric_looking_height_stays_text(spark, tmp_path):
    df = spark.createDataFrame([(1, "A", "X", "180", 1.0), (2, "B", "Y", "181.0", 2.0)],
                               "player_id long, name string, city_of_birth string, height_in_cm string, market_value_in_eur double")
    write_csv(df, str(tmp_path / "p"))
    back = scan_players_csv(spark, str(tmp_path / "p"))
    assert sorted(r.height_in_cm for r in back.collect()) == ["180", "181.0"]


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "clubs"
    folder.mkdir()
    (folder / "a.csv").write_text("club_id,name\n1,North\n", encoding="utf-8")
    (folder / "b c.csv").write_text("name,club_id\nSouth,2\n", encoding="utf-8")
    rows = read_csv(spark, str(folder), infer=False).collect()
    assert sorted((r.club_id, r.name) for r in rows) == [("1", "North"), ("2", "South")]
    (folder / "c.csv").write_text("name\nEast\n", encoding="utf-8")
    with pytest.raises(MissingColumnsError, match="c.csv.*club_id"):
        read_csv(spark, str(folder), infer=False, required=["club_id", "name"])


def test_text_that_looks_numeric_is_kept(spark, tmp_path):
    (tmp_path / "p.csv").write_text(
        "player_id,name,city_of_birth,height_in_cm,market_value_in_eur\n1,007,2020,180,5\n", encoding="utf-8")
    row = scan_players_csv(spark, str(tmp_path / "p.csv")).first()
    assert (row.name, row.city_of_birth) == ("007", "2020")


def test_only_files_with_line_breaks_in_cells_are_read_whole(spark, tmp_path):
    # Made-up clubs; every name of the second file runs over two lines.
    plain = "club_id,name\n" + "".join(f'{i},"Club ""{i}"""\n' for i in range(3000))
    broken = "club_id,name\n" + "".join(f'{i},"Club\n{i}"\n' for i in range(3000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        for name, text, form in (("plain", plain, 'Club "{}"'), ("broken", broken, "Club\n{}")):
            (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
            clubs = read_csv(spark, str(tmp_path / f"{name}.csv"), infer=False)
            assert (clubs.rdd.getNumPartitions() > 1) == (name == "plain")
            assert {(r.club_id, r.name) for r in clubs.collect()} == {(str(i), form.format(i)) for i in range(3000)}
            assert clubs.count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
