"""Fixed, lower-case schemas of every table and landed payload the library reads.

Schemas are declared rather than inferred, so a channel name such as ``007`` or a
partition value never changes type with the data.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, I = StringType(), LongType(), DateType(), IntegerType()

# Raw snapshot rows as the collector wrote them (counters still text).
RAW_VIDEO = _struct(("video_id", S), ("title", S), ("published_date", D), ("views", S),
                    ("likes", S), ("favorite", S), ("comments", S), ("playlist_id", S),
                    ("inserted_date", D))
RAW_CHANNEL = _struct(("channel_name", S), ("subscriber", S), ("views", S), ("videos", S),
                      ("playlist_id", S), ("inserted_date", D))

# Typed snapshot rows.
VIDEO = _struct(("video_id", S), ("title", S), ("published_date", D), ("views", L),
                ("likes", L), ("favorite", L), ("comments", L), ("playlist_id", S),
                ("inserted_date", D))
CHANNEL = _struct(("channel_name", S), ("subscriber", L), ("views", L), ("videos", L),
                  ("playlist_id", S), ("inserted_date", D))

VIDEO_COUNTERS = ("views", "likes", "favorite", "comments")
CHANNEL_COUNTERS = ("subscriber", "views", "videos")

# Curated tables.
VIDEO_DIMENSION = _struct(("playlist_id", S), ("video_id", S), ("title", S),
                          ("inserted_date", D), ("published_date", D))
VIDEO_METRICS = _struct(("views", L), ("likes", L), ("favorite", L), ("comments", L),
                        ("video_id", S), ("inserted_date", D))
CHANNEL_MONTHLY = _struct(("channel_name", S), ("playlist_id", S), ("published_month", I),
                          ("totalviews", L), ("totallikes", L), ("totalfavorite", L),
                          ("totalcomments", L))

# Landed API responses (only the fields the library reads).
CHANNEL_RESPONSE = _struct(("items", ArrayType(_struct(
    ("id", S),
    ("snippet", _struct(("title", S))),
    ("statistics", _struct(("subscriberCount", S), ("viewCount", S), ("videoCount", S))),
    ("contentDetails", _struct(("relatedPlaylists", _struct(("uploads", S))))),
))))
PLAYLIST_PAGE = _struct(("nextPageToken", S), ("items", ArrayType(_struct(
    ("contentDetails", _struct(("videoId", S), ("videoPublishedAt", S))),
))))
VIDEO_RESPONSE = _struct(("items", ArrayType(_struct(
    ("id", S),
    ("snippet", _struct(("title", S), ("publishedAt", S), ("channelId", S))),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("favoriteCount", S),
                           ("commentCount", S))),
))))
ARRIVAL_EVENT = _struct(("Records", ArrayType(_struct(
    ("eventTime", S),
    ("s3", _struct(("object", _struct(("key", S), ("size", L))))),
))))

# Landed tables that carry the payloads.
CHANNEL_RESPONSES = _struct(("inserted_date", D), ("body", S))
PLAYLIST_PAGES = _struct(("inserted_date", D), ("playlist_id", S), ("page_no", I), ("body", S))
VIDEO_RESPONSES = _struct(("inserted_date", D), ("playlist_id", S), ("batch_no", I), ("body", S))
ARRIVALS = _struct(("event_id", S), ("received_at", TimestampType()), ("body", S))

# One routed record of an arrival event.
ROUTED_RECORD = _struct(("event_id", S), ("record_no", I), ("object_key", S), ("dataset", S),
                        ("inserted_date", D), ("playlist_id", S),
                        ("event_time", TimestampType()), ("received_at", TimestampType()))

# A crawler's choice-typed counters.
CHOICE = _struct(("long", L), ("double", DoubleType()), ("string", S))
CRAWLED_COUNTERS = _struct(("video_id", S), ("playlist_id", S), ("inserted_date", D),
                           ("views", CHOICE), ("likes", L), ("favorite", CHOICE),
                           ("comments", L))

EMPLOYEES = _struct(("emp_id", L), ("dept", S), ("salary", DoubleType()))

TABLES = {
    "video_snapshots": RAW_VIDEO,
    "channel_snapshots": RAW_CHANNEL,
    "channel_responses": CHANNEL_RESPONSES,
    "playlist_pages": PLAYLIST_PAGES,
    "video_responses": VIDEO_RESPONSES,
    "arrivals": ARRIVALS,
    "crawled_counters": CRAWLED_COUNTERS,
    "employees": EMPLOYEES,
}
