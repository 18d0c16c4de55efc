"""Reading a folder of race and weather CSV files."""

from __future__ import annotations

from pitwall.sources.csv_files import LAP_CSV_COLUMNS, WEATHER_CSV_COLUMNS, read_lap_csv_folder, read_weather_csv_folder, \
    unrouted_files
from pitwall.sources.tables import clean_laps, first_weather_copies


def write(path, columns, rows):
    lines = [",".join(header for header, *_ in columns)]
    lines += [",".join(str(row.get(name, "")) for _, name, _ in columns) for row in rows]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_folder(spark, tmp_path):
    # Invented laps and samples; the second lap is there twice, the sample was sent again with another value.
    laps = [{"row_index": i, "time": f"0 days 00:0{i}:00", "driver": "AAA", "position": 1.0} for i in (1, 2, 2)]
    write(tmp_path / "012-2024-São Grand + Prix-Race.csv", LAP_CSV_COLUMNS, laps)
    samples = [{"row_index": 0, "time": "0 days 00:00:10", "air_temp": t} for t in (25.0, 99.0)]
    write(tmp_path / "013-2024-São Grand + Prix-Race-weather.csv", WEATHER_CSV_COLUMNS, samples)
    (tmp_path / "read me.txt").write_text("x")
    found = clean_laps(read_lap_csv_folder(spark, str(tmp_path)), ["race_file", "row_index", "race_name", "driver"])
    assert sorted(map(tuple, found.collect())) == [
        ("012-2024-São Grand + Prix-Race.csv", i, "São Grand + Prix", "AAA") for i in (1, 2)]
    first = first_weather_copies(read_weather_csv_folder(spark, str(tmp_path))).collect()
    assert [(r.file_name, r.air_temp) for r in first] == [("013-2024-São Grand + Prix-Race-weather.csv", 25.0)]
    assert [r.file_name for r in unrouted_files(spark, str(tmp_path)).collect()] == ["read me.txt"]
