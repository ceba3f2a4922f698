SELECT ts, event_id, severity, printf(
    '%s *%s* | Score: `%.3f` | Amount: `$%.2f` | User: `%s` | Phase: `%s` | `%d.%06d`',
    if(severity = 'HIGH', '🚨', '🆘'),
    severity,
    if(isfinite(anomaly_score), anomaly_score, 0),
    if(isfinite(amount), amount, 0),
    coalesce(user_id::VARCHAR, 'None'),
    coalesce(phase, 'unknown'),
    epoch_us(ts) // 1000000,
    epoch_us(ts) % 1000000
) AS message
FROM alerts
WHERE severity IN ('HIGH', 'CRITICAL')
