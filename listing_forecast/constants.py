"""Fixed values that the listing jobs filter on."""

# The 37 accepted make codes, in ascending order. Codes end in the capital letter O.
ACCEPTED_MAKES = (
    "20001O", "20005O", "20006O", "20008O", "20012O", "20015O", "20016O", "20017O", "20019O",
    "20021O", "20024O", "20025O", "20028O", "20030O", "20032O", "20035O", "20038O", "20041O",
    "20042O", "20044O", "20049O", "20052O", "20053O", "20061O", "20064O", "20066O", "20068O",
    "20070O", "20073O", "20074O", "20075O", "20077O", "20081O", "20085O", "20088O", "20089O",
    "44763O",
)

# Accepted model-year codes: the years 2007 to 2017, each followed by the capital letter O.
ACCEPTED_YEARS = tuple(f"{year}O" for year in range(2007, 2018))

# Days on sale kept for training and scoring, both ends inclusive.
MIN_DAYS = 1
MAX_DAYS = 180

# Salt of the stable vehicle hash split and the share of hash buckets (out of 100) that train.
SPLIT_SALT = "42:"
TRAIN_PERCENT = 70

# The five categorical features and the numeric features, in feature-vector order.
CATEGORICAL = ("dma_code", "make_id", "make_model_id", "model_year", "trim_id")
NUMERIC_WITH_VIEWS = ("mileage", "price", "photo_count", "vdp_views")
NUMERIC_NO_VIEWS = ("mileage", "price", "photo_count")
