-- Each page's payload, and the page whose record holds it.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           row_number() OVER (PARTITION BY coalesce(html, '') ORDER BY page_id DESC) AS place,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes,
       -- Ten hexadecimal digits make eight digits of base32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(hex, digit // 8 * 10 + 1, 10))::BIGINT >> (35 - digit % 8 * 5)) & 31)
           ] FOR digit IN range(32)
       ], '') AS payload_digest,
       CASE WHEN place = 1 THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN place > 1 THEN response END AS refers_to
FROM payloads
