"""Fixed schemas of the frames the jobs pass between stages."""

from pyspark.sql import types as T

TRACK_FIELDS = ["ts_ms", "artist_id", "artist_name", "track_id", "track_name"]
TEXT_FIELDS = ["artist_id", "artist_name", "track_id", "track_name"]
PLAY_COLUMNS = ["user_id", *TRACK_FIELDS]
SESSION_KEY = ["user_id", "start_ms", "end_ms"]
RANKED_COLUMNS = ["rank", "user_id", "start_ms", "end_ms", "track_count"]

# One play, ordered so that sorting an array of tracks sorts by time first.
TRACK = T.StructType([
    T.StructField("ts_ms", T.LongType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
])

PLAYS = T.StructType([T.StructField("user_id", T.StringType()), *TRACK.fields])

SESSIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("track_count", T.LongType()),
    T.StructField("tracks", T.ArrayType(TRACK)),
])

# Wire layout of one track inside the JSON hand-off messages.
WIRE_TRACK = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("artistId", T.StringType()),
    T.StructField("artistName", T.StringType()),
    T.StructField("trackId", T.StringType()),
    T.StructField("trackName", T.StringType()),
])

WIRE_SESSION_KEY = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
])

# Columns of a message read from a broker topic (Kafka source layout).
BROKER_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

STORE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("tracks", T.ArrayType(TRACK)),
])

SNAPSHOT = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("track_count", T.LongType()),
])
