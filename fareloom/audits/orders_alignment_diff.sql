WITH usual AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {{usual_orders}})
    ON COLUMNS(* EXCLUDE (purchase_id)) INTO NAME column_name VALUE usual_value
),
corrected AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {{orders_position_aligned}})
    ON COLUMNS(* EXCLUDE (purchase_id)) INTO NAME column_name VALUE corrected_value
)
SELECT * FROM usual JOIN corrected USING (purchase_id, column_name)
WHERE usual_value <> corrected_value AND column_name NOT IN ('Revenue', 'purchaseDate', 'purchaseTime')
