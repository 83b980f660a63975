SELECT sku_id,
       days[1] AS d01, days[2] AS d02, days[3] AS d03, days[4] AS d04, days[5] AS d05, days[6] AS d06,
       days[7] AS d07, days[8] AS d08, days[9] AS d09, days[10] AS d10, days[11] AS d11, days[12] AS d12,
       days[13] AS d13, days[14] AS d14, days[15] AS d15, days[16] AS d16, days[17] AS d17, days[18] AS d18,
       days[19] AS d19, days[20] AS d20, days[21] AS d21, days[22] AS d22, days[23] AS d23, days[24] AS d24,
       days[25] AS d25, days[26] AS d26, days[27] AS d27, days[28] AS d28, days[29] AS d29, days[30] AS d30,
       days[31] AS d31,
       revenue AS month_revenue
FROM (SELECT sku_id, list(price * units ORDER BY date_id) AS days FROM january_cell GROUP BY sku_id)
JOIN january_total USING (sku_id)
