-- uses: owner_exposure
SELECT * FROM owner_exposure
