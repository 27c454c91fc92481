CASE WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
     WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age >= 55 THEN '55+' ELSE 'unknown' END
