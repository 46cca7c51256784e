"""Declared schemas of every input and output table.

Inputs are always read with these schemas, never inferred, so a changed file
layout fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Nested post record as delivered on the post topics, with its delivery metadata.
RAW_POSTS_DDL = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, record_key STRING, ingested_at TIMESTAMP, "
    "CreatedAt TIMESTAMP, Id BIGINT, Text STRING, Source STRING, Truncated BOOLEAN, "
    "InReplyToStatusId BIGINT, InReplyToUserId BIGINT, InReplyToScreenName STRING, "
    "GeoLocation STRUCT<Latitude: DOUBLE, Longitude: DOUBLE>, "
    "Place STRUCT<Name: STRING, StreetAddress: STRING, CountryCode: STRING, Id: STRING, Country: STRING, "
    "PlaceType: STRING, URL: STRING, FullName: STRING>, "
    "Favorited BOOLEAN, Retweeted BOOLEAN, FavoriteCount INT, "
    "User STRUCT<Id: BIGINT, Name: STRING, ScreenName: STRING, Location: STRING, Description: STRING, "
    "FollowersCount: INT, FriendsCount: INT, FavouritesCount: INT, StatusesCount: INT, CreatedAt: TIMESTAMP, "
    "Verified: BOOLEAN, Protected: BOOLEAN, Lang: STRING, WithheldInCountries: ARRAY<STRING>>, "
    "Retweet BOOLEAN, Contributors ARRAY<BIGINT>, RetweetCount INT, RetweetedByMe BOOLEAN, "
    "CurrentUserRetweetId BIGINT, PossiblySensitive BOOLEAN, Lang STRING, WithheldInCountries ARRAY<STRING>, "
    "HashtagEntities ARRAY<STRUCT<Text: STRING, Start: INT, End: INT>>, "
    "UserMentionEntities ARRAY<STRUCT<Name: STRING, Id: BIGINT, Text: STRING, ScreenName: STRING, "
    "Start: INT, End: INT>>, "
    "SymbolEntities ARRAY<STRUCT<Start: INT, End: INT, Text: STRING>>, "
    "URLEntities ARRAY<STRUCT<URL: STRING, Text: STRING, ExpandedURL: STRING, Start: INT, End: INT, "
    "DisplayURL: STRING>>, "
    "MediaEntities ARRAY<STRUCT<Id: BIGINT, Type: STRING, MediaURLHttps: STRING, "
    "Sizes: ARRAY<STRUCT<key: INT, value: STRUCT<Resize: INT, Width: INT, Height: INT>>>, "
    "VideoDurationMillis: BIGINT, VideoVariants: ARRAY<STRUCT<Url: STRING, Bitrate: INT, ContentType: STRING>>, "
    "ExtAltText: STRING>>"
)

# The accepted-post value: the six narrowed fields plus the sentiment score.
SCORED_VALUE_DDL = (
    "created_at TIMESTAMP, post_id BIGINT, text STRING, user_id BIGINT, user_name STRING, "
    "followers INT, score DOUBLE"
)

# Keyed scored-post records, the input of the score job.
SCORED_POSTS_DDL = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, record_key BIGINT, ingested_at TIMESTAMP, "
    "value STRUCT<created_at: TIMESTAMP, post_id: BIGINT, text: STRING, user_id: BIGINT, user_name: STRING, "
    "followers: INT, score: DOUBLE>"
)

# Change log of the author gate's state, as an earlier run of the filter job wrote it.
GATE_CHANGELOG_DDL = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, record_key BIGINT, written_at TIMESTAMP, "
    "value STRUCT<userId: BIGINT, latestTweetsTimes: ARRAY<BIGINT>, totalTweets: BIGINT, "
    "avgLatestScore: DOUBLE, shouldIgnore: BOOLEAN>"
)

# Per-author score records emitted each minute by an earlier run of the score job.
SCORE_SNAPSHOTS_DDL = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, record_key BIGINT, emitted_at TIMESTAMP, "
    "value STRUCT<timeOfScore: TIMESTAMP, totalTweets: BIGINT, totalScore: DOUBLE, totalAvgScore: DOUBLE>"
)

SENTIMENT_LEXICON_DDL = "term STRING, weight INT, lang STRING"

LABELLED_SENTENCES_DDL = "sentence_id BIGINT, text STRING, lang STRING, label STRING, split STRING"

DOCUMENTS_DDL = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Output tables.
ACCEPTED_POSTS_DDL = (
    "created_at TIMESTAMP, post_id BIGINT, text STRING, user_id BIGINT, user_name STRING, followers INT, "
    "score DOUBLE, topic STRING, kafka_partition INT, kafka_offset BIGINT"
)
LABELLED_POSTS_DDL = "post_id BIGINT, text STRING, lang STRING, label STRING, split STRING"

# Dead letters as an earlier run left them on their topic; payloads are JSON text.
DEAD_LETTER_LOG_DDL = (
    "topic STRING, kafka_partition INT, kafka_offset BIGINT, written_at TIMESTAMP, stage STRING, payload STRING, "
    "source_topic STRING, source_partition INT, source_offset BIGINT, exception STRING, stacktrace STRING"
)

DEAD_LETTERS_DDL = (
    "stage STRING, payload BINARY, topic STRING, partition INT, offset BIGINT, exception STRING, "
    "stacktrace STRING"
)

AUTHOR_STATE_DDL = (
    "user_id BIGINT, recent_posts BIGINT, oldest_at TIMESTAMP, total_posts BIGINT, bias DOUBLE, "
    "should_ignore BOOLEAN"
)

AUTHOR_SCORES_DDL = (
    "user_id BIGINT, scored_at TIMESTAMP, total_posts BIGINT, total_score DOUBLE, avg_score DOUBLE"
)

SNAPSHOT_DDL = (
    "tick TIMESTAMP, user_id BIGINT, total_posts BIGINT, total_score DOUBLE, avg_score DOUBLE, "
    "last_at TIMESTAMP"
)

TABLE_DDL = {
    "raw_posts": RAW_POSTS_DDL,
    "scored_posts": SCORED_POSTS_DDL,
    "gate_changelog": GATE_CHANGELOG_DDL,
    "score_snapshots": SCORE_SNAPSHOTS_DDL,
    "sentiment_lexicon": SENTIMENT_LEXICON_DDL,
    "labelled_sentences": LABELLED_SENTENCES_DDL,
    "labelled_posts": LABELLED_POSTS_DDL,
    "dead_letters": DEAD_LETTER_LOG_DDL,
    "documents": DOCUMENTS_DDL,
}


def schema_of(table: str) -> StructType:
    """The declared schema of a known input table."""
    return StructType.fromDDL(TABLE_DDL[table])


def ddl_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
