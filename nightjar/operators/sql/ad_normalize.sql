-- Domain controller logons in the common identity schema.
SELECT record_id::VARCHAR AS event_ref, TimeCreated AS event_time, 'identity_authentication' AS event_type,
       'active_directory' AS source_system,
       lower(CASE WHEN contains(TargetUserName, '@') THEN TargetUserName ELSE TargetUserName || '@example.com' END) AS user_id,
       IpAddress AS src_ip, geo.city AS city, geo.country AS country, geo.lat::DOUBLE AS latitude, geo.lon::DOUBLE AS longitude,
       CASE WHEN Status = '0x0' THEN 'success' ELSE 'failure' END AS auth_result,
       'not_applicable' AS mfa_result, 'managed' AS device_trust, 'internal' AS asn_reputation, 5::INTEGER AS risk_score
FROM ad_logons
