-- A statement blueprint: how many orders each driver took and delivered for each fleet in the period.
SELECT
    fleet,
    city AS fleet_city,
    driver_username,
    count(*) AS deliveries,
    count_if(
        last_delivery_status = 'done'
        OR (last_delivery_status = 'cancelled' AND cancellation_reason = 'Order delivered')
    ) AS delivered
FROM {deliveries}
LEFT JOIN {fleets} ON backend_name = fleet
WHERE gastronomic_day BETWEEN :period_start AND :period_stop
GROUP BY fleet, city, driver_username
