-- Identity-provider log records in the common identity schema.
SELECT uuid::VARCHAR AS event_ref, published AS event_time, 'identity_authentication' AS event_type,
       'okta' AS source_system, lower(actor.alternateId) AS user_id, client.ipAddress AS src_ip,
       client.geographicalContext.city AS city, client.geographicalContext.country AS country,
       client.geographicalContext.geolocation.lat::DOUBLE AS latitude, client.geographicalContext.geolocation.lon::DOUBLE AS longitude,
       CASE WHEN outcome.result = 'SUCCESS' THEN 'success' ELSE 'failure' END AS auth_result,
       'not_challenged' AS mfa_result, 'unknown' AS device_trust,
       CASE WHEN contains(lower(securityContext.asOrg), 'hosting') THEN 'hosting_provider' ELSE 'unknown' END AS asn_reputation,
       coalesce(CASE WHEN regexp_full_match(trim(debugContext.debugData.riskScore), '[+-]?[0-9]+')
                     THEN TRY_CAST(trim(debugContext.debugData.riskScore) AS INTEGER) END, 0)::INTEGER AS risk_score
FROM okta_events
