"""Small builders shared by the tests."""

import math

HISTORY_HEADER = (
    "vehicle_id,c1,dma_code,mileage,price,photo_count,days,vdp_views,total_vehicles,c9,c10,"
    "make_id,make_model_id,model_year,trim_id"
)


def line_table(spark, lines, file_name="history/2017-01-02/feed-000.csv"):
    """A line table from a list of texts (line numbers from 1), or of (file, text) pairs."""
    rows, counters = [], {}
    for item in lines:
        name, text = (item if isinstance(item, tuple) else (file_name, item))
        counters[name] = counters.get(name, 0) + 1
        rows.append((name, counters[name], text))
    return spark.createDataFrame(rows, "file_name string, line_no int, value string")


def history_line(vid, dma="501O", mileage="1000", price="9000", photos="4", days="30",
                 views="10", total="55", make="20032O", model="30001O", year="2014O",
                 trim="40001O"):
    """A made-up history feed line with the 15 positional fields."""
    return ",".join([vid, "x", dma, mileage, price, photos, days, views, total, "x", "x",
                     make, model, year, trim])


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            import datetime as dt
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
