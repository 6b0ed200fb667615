-- Cloud directory sign-ins in the common identity schema.
SELECT id::VARCHAR AS event_ref, createdDateTime AS event_time, 'identity_authentication' AS event_type,
       'entra_id' AS source_system, lower(userPrincipalName) AS user_id, ipAddress AS src_ip,
       location.city AS city, location.countryOrRegion AS country,
       location.geoCoordinates.latitude::DOUBLE AS latitude, location.geoCoordinates.longitude::DOUBLE AS longitude,
       CASE WHEN status.errorCode = 0 THEN 'success' ELSE 'failure' END AS auth_result,
       CASE WHEN conditionalAccessStatus = 'success' THEN 'passed' ELSE 'unknown' END AS mfa_result,
       CASE WHEN deviceDetail.trustType IS NOT NULL AND deviceDetail.trustType <> '' THEN 'managed' ELSE 'unknown' END AS device_trust,
       'business_isp' AS asn_reputation,
       (CASE riskLevelAggregated WHEN 'none' THEN 0 WHEN 'low' THEN 15 WHEN 'medium' THEN 55 WHEN 'high' THEN 90 ELSE 0 END)::INTEGER AS risk_score
FROM entra_signins
