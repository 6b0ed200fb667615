-- Per-event direction classes, service label, peer name and risky-file flag.
SELECT event_id, coalesce(event_time, ts) AS event_time,
       coalesce((src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%'), false) AS src_internal, coalesce((dest_ip LIKE '10.%' OR dest_ip LIKE '172.16.%' OR dest_ip LIKE '192.168.%'), false) AS dest_internal,
       coalesce((src_ip LIKE '10.%' OR src_ip LIKE '172.16.%' OR src_ip LIKE '192.168.%'), false) AND dest_ip IS NOT NULL AND NOT coalesce((dest_ip LIKE '10.%' OR dest_ip LIKE '172.16.%' OR dest_ip LIKE '192.168.%'), false) AS is_egress,
       CASE dest_port WHEN 22 THEN 'SSH' WHEN 445 THEN 'SMB' WHEN 3389 THEN 'RDP' WHEN 5985 THEN 'WinRM' WHEN 5986 THEN 'WinRM-HTTPS' END AS service_label,
       coalesce(host, server_name, dest_ip) AS peer_name,
       coalesce(mime_type IN ('application/x-dosexec', 'application/x-msdownload', 'application/x-executable',
                              'application/x-sh', 'application/javascript', 'text/x-powershell'), false)
       OR coalesce(suffix(filename, '.exe') OR suffix(filename, '.dll') OR suffix(filename, '.scr') OR suffix(filename, '.ps1')
                   OR suffix(filename, '.bat') OR suffix(filename, '.cmd') OR suffix(filename, '.vbs') OR suffix(filename, '.js'), false) AS risky_file
FROM net_events
