SELECT job, instance, labels, tick_ts,
    sum(gain) FILTER (contains(metric, 'receive')) / 300 AS receive_rate,
    sum(gain) FILTER (contains(metric, 'transmit')) / 300 AS transmit_rate
FROM {{five_minute_gains}}
WHERE metric IN ('node_network_receive_bytes_total', 'node_network_transmit_bytes_total')
GROUP BY ALL
