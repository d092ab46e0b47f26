-- uses: model_ads
SELECT id, row_no, age, gender, inches, color, breed, breed_group, price, logprice FROM model_ads
