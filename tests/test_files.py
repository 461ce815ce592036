"""Downloaded CSV files become the same long series as delivered tables."""

from __future__ import annotations

import pytest

from panelspark.plans.cleaning import clean_governance, indicators_from_csv, sources_from_csv, unpivot_indicators


def test_csv_folder_to_long_series(spark, tmp_path):
    (tmp_path / "trade.csv").write_text(
        'Country Name,Country Code,1996 [YR1996],1997 [YR1997]\n"Northland, Rep.",NOR,12.5,..\nSouthland,SOU,NA,7\n')
    (tmp_path / "urban.csv").write_text("Country Name,Country Code,1998 [YR1998]\nNorthland,NOR,60\n")
    (tmp_path / "notes.txt").write_text("not a table")
    got = {tuple(r) for r in unpivot_indicators(indicators_from_csv(spark, str(tmp_path)), text=True).collect()}
    assert got == {("trade", "Northland, Rep.", "NOR", 1996, 12.5), ("trade", "Southland", "SOU", 1997, 7.0),
                   ("urban", "Northland", "NOR", 1998, 60.0)}
    with pytest.raises(ValueError):
        indicators_from_csv(spark, str(tmp_path), include=["absent"])


def test_files_are_known_by_name_and_header_and_names_stay_as_they_are(spark, tmp_path):
    names = ["NA", " Northland", "", 'The "Isles"', "A, B\t"]
    rows = "".join('"' + n.replace('"', '""') + f'",X,s,c,{i}.5,\n' for i, n in enumerate(names))
    (tmp_path / "trade.csv").write_text("Country Name,Country Code,Series Name,Series Code,1996 [YR1996],1997 [YR1997]\n" + rows)
    (tmp_path / "co2.csv").write_text("Country Name,Country Code,Indicator Name,Indicator Code,1996\nNA,X,s,c,1.25E-5\n")
    (tmp_path / "hand_notes.csv").write_text("Country Name,Country Code,1996\nNowhere,N,1\n")
    (tmp_path / "other.csv").write_text("who,what\na,b\n")
    (tmp_path / "g.csv").write_text("countryname,code,year,indicator,estimate,stddev,nsource,pctrank,pctranklower,pctrankupper\n"
                                    "NA,X,2000,rq,-0.5,1,1,1,1,1\n")
    with pytest.raises(ValueError, match="inequality"):
        sources_from_csv(spark, str(tmp_path))
    (tmp_path / "i.csv").write_text("country,year,gini_disp\nNA,2000,31.5\n")
    wide, plain, governance, inequality = sources_from_csv(spark, str(tmp_path))
    assert {(r.country, r.value) for r in unpivot_indicators(wide, text=True).collect()} == {
        (n, i + 0.5) for i, n in enumerate(names)}
    assert [tuple(r) for r in unpivot_indicators(plain, text=False).collect()] == [("co2", "NA", "X", 1996, 1.25e-5)]
    assert clean_governance(governance).first().country == "NA"
    assert tuple(inequality.first()) == ("NA", 2000, 31.5)
