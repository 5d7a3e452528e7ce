-- Host and first video parameter of every resolution, with java.net.URI rules:
-- an invalid URI (white space or other illegal characters, a bad percent
-- escape, an empty authority, a bad scheme) has neither; a relative URI has no host.
link_check AS (
  SELECT url, validated_url,
    validated_url IS NOT NULL
      AND NOT regexp_matches(validated_url, '[\s<>"{}|\\^`\[\]]')
      AND NOT contains(regexp_replace(validated_url, '%[0-9A-Fa-f]{2}', '', 'g'), '%')
      AND NOT regexp_matches(validated_url, '^[A-Za-z][A-Za-z0-9+.-]*://([/?#]|$)')
      AND NOT regexp_matches(validated_url, '^[^/?#]*[^A-Za-z0-9+.:/?#-][^/?#]*:')
      AND NOT regexp_matches(validated_url, '^:') AS valid
  FROM resolved_urls
), link_query AS (
  SELECT url, validated_url, valid,
    CASE WHEN valid THEN nullif(regexp_extract(validated_url,
      '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([^:/?#]*)', 2), '') END AS host,
    CASE WHEN valid AND NOT regexp_matches(validated_url, '^[A-Za-z][A-Za-z0-9+.-]*:[^/]')
              AND regexp_matches(validated_url, '^[^?#]*\?')
         THEN regexp_extract(validated_url, '^[^?#]*\?([^#]*)', 1) END AS query
  FROM link_check
), link_parts AS (
  SELECT url, validated_url, host,
    CASE WHEN regexp_matches('&' || query, '&v=') THEN
      url_decode(regexp_extract('&' || query, '&v=([^&]*)', 1)) END AS video_param
  FROM link_query
)
