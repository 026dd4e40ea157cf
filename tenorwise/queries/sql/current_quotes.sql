-- uses: stream_current_quotes
SELECT * EXCLUDE (published_at) FROM stream_current_quotes
