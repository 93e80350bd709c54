"""Raw feed documents, whole and broken ones."""

import json

from epicentre.sources.feed import ingest_documents, read_feed_documents


def test_broken_documents_are_kept_whole(spark, scratch):
    # Made-up feed responses; some are deliberately cut off or malformed.
    feature = {"id": "é1", "properties": {"mag": 2.5, "time": 5, "net": " us", "new": [1]},
               "geometry": {"type": "Point", "coordinates": [1.25, -2.0]}}
    odd = {"id": "b", "properties": {"mag": "NaN", "rms": "Infinity"}}
    whole = json.dumps({"type": "FeatureCollection", "metadata": {"x": 1}, "features": [feature, feature, odd]}, indent=1)
    texts = {"whole": whole, "cut": whole[:len(whole) // 2], "late": whole[:-1], "empty": '{"features": []}', "none": "{}",
             "null": '{"features": null}', "blank": "", "object": '{"features": {"id": "x"}}'}
    for name, text in texts.items():
        with open(f"{scratch}/{name}.json", "w", encoding="utf-8") as file:
            file.write(text)
    bad = f"{scratch}-unreadable"
    for _ in range(2):
        rows = ingest_documents(read_feed_documents(spark, scratch), bad).collect()
        assert sorted((r["event_id"], r["magnitude"], r["event_time"], r["network"], r["longitude"], r["latitude"],
                       r["depth"], r["rms"]) for r in rows) == [
            ("b", None, None, None, None, None, None, None)] + [("é1", 2.5, 5, " us", 1.25, -2.0, None, None)] * 2
        kept = {r["document"].split("/")[-1]: r["text"] for r in spark.read.parquet(bad).collect()}
        assert spark.read.parquet(bad).count() == len(kept)
        assert kept == {f"{n}.json": texts[n] for n in ("cut", "late", "none", "null", "blank", "object") if texts[n]} | (
            {"blank.json": ""} if "blank.json" in kept else {})
