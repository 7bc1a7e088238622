"""Table schemas and the column groups shared by operators.

Column names follow the price service: `process` is the market, `fecha` and `hora` are the
operating date and its 1-based hour, `pml` is the price and `pml_ene`, `pml_per` and `pml_cng`
are its energy, loss and congestion components. `fecha_extraccion` is the extraction timestamp.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DAY_AHEAD = "MDA"
REAL_TIME = "MTR"
MARKETS = (DAY_AHEAD, REAL_TIME)

# `node_id` comes first because Spark sorts fastest on a high-cardinality leading key.
SERIES = ("node_id", "process")
PRICE_KEY = (*SERIES, "ts")
COMPONENTS = ("pml_ene", "pml_per", "pml_cng")
PRICES = ("pml", *COMPONENTS)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_HOURLY_PRICE_FIELDS = {
    "process": TEXT,
    "node_id": TEXT,
    "fecha": TEXT,
    "hora": INT,
    **dict.fromkeys(PRICES, DOUBLE),
    "ts": TIMESTAMP,
}

RAW_PRICES = struct(**_HOURLY_PRICE_FIELDS, fecha_extraccion=TIMESTAMP)

CLEAN_PRICES = struct(**_HOURLY_PRICE_FIELDS, mda_imputed=BOOLEAN)

LOAD_REQUESTS = struct(
    request_id=LONG,
    zone_id=LONG,
    process=TEXT,
    nodes=ArrayType(TEXT),
    start_date=DATE,
    end_date=DATE,
    requested_at=TIMESTAMP,
)

LANDED_RESPONSES = struct(
    response_id=LONG,
    request_id=LONG,
    process=TEXT,
    chunk_start=DATE,
    chunk_end=DATE,
    http_status=INT,
    body=TEXT,
    fecha_extraccion=TIMESTAMP,
)

LOAD_STATE = struct(
    node_id=TEXT, process=TEXT, ultima_fecha_extraida=DATE, corrida=TEXT, filas=LONG
)

ARCHIVE_FILES = struct(file_id=LONG, zone_id=LONG, file_name=TEXT, csv_text=TEXT)

ZONE_NODES = struct(zone_id=LONG, node_id=TEXT)

QUALITY_EVENTS = struct(
    run_id=TEXT,
    stage=TEXT,
    node_id=TEXT,
    event=TEXT,
    quantity=LONG,
    resolution=TEXT,
    detail=TEXT,
)

MODELS = struct(
    node_id=TEXT,
    horizon=TEXT,
    model=TEXT,
    run_id=TEXT,
    n_train=LONG,
    train_end=TIMESTAMP,
    gains=ArrayType(DOUBLE),
    ensemble=BinaryType(),
)

ARIMAX_MODELS = struct(
    node_id=TEXT,
    **dict.fromkeys(("beta", "ar", "ma", "errors", "shocks"), ArrayType(DOUBLE)),
    sigma2=DOUBLE,
    last_ts=TIMESTAMP,
    as_fitted=struct(
        errors=ArrayType(DOUBLE), shocks=ArrayType(DOUBLE), last_ts=TIMESTAMP
    ),
    digest=LONG,
)

ISOLATION_TREES = struct(
    node_id=TEXT,
    tree=INT,
    n_train=LONG,
    n_drawn=INT,
    split_inputs=ArrayType(ShortType()),
    node_values=ArrayType(DOUBLE),
)

FORECAST_INPUTS = struct(
    node_id=TEXT,
    horizon=TEXT,
    ts=TIMESTAMP,
    origin=TIMESTAMP,
    inputs=ArrayType(DOUBLE),
    complete=BOOLEAN,
    naive=DOUBLE,
)

FORECASTS = struct(
    node_id=TEXT,
    horizon=TEXT,
    ts=TIMESTAMP,
    forecast=DOUBLE,
    model=TEXT,
    run_id=TEXT,
    origin=TIMESTAMP,
)

NODE_THRESHOLDS = struct(node_id=TEXT, threshold=DOUBLE, n_scored=LONG, n_alerts=LONG)

ALERTS = struct(
    node_id=TEXT,
    ts=TIMESTAMP,
    hora_dia=INT,
    dia_semana=INT,
    pml=DOUBLE,
    resid=DOUBLE,
    score=DOUBLE,
    threshold=DOUBLE,
    excess=DOUBLE,
)
