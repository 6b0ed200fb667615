-- VPN gateway logins in the common identity schema.
SELECT session_id::VARCHAR AS event_ref, "timestamp" AS event_time, 'identity_authentication' AS event_type,
       'vpn' AS source_system, lower(username) AS user_id, remote_ip AS src_ip, geo_city AS city, geo_country AS country,
       geo_lat::DOUBLE AS latitude, geo_lon::DOUBLE AS longitude,
       CASE WHEN result = 'allow' THEN 'success' ELSE 'failure' END AS auth_result,
       coalesce(mfa, 'unknown') AS mfa_result, coalesce(device_posture, 'unknown') AS device_trust,
       coalesce(asn_reputation, 'unknown') AS asn_reputation, coalesce(risk, 0)::INTEGER AS risk_score
FROM vpn_logins
