SELECT u.tweet_id, u.user_id, u.url, r.validated_url, u.creation_date
FROM user_urls u JOIN resolved_urls r ON r.url = u.url
