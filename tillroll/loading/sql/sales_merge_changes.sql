SELECT * FROM corrected_sales
