"""Declared schemas of the input tables; streams and readers never infer."""

TWEET_LINES_SCHEMA = "file_name string, line_no bigint, received_at timestamp, value string"

TWEETS_SCHEMA = (
    "post_id bigint, created_at timestamp, user_id bigint, screen_name string, text string, lang string, "
    "entities struct<hashtags: array<struct<text: string, indices: array<int>>>, user_mentions: array<string>>, "
    "retweet_of bigint, retweet_count int, source string, ingested_at timestamp"
)

COUNT_LINES_SCHEMA = "file_name string, line_no bigint, value string"
